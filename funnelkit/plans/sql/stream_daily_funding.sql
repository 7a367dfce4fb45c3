SELECT CAST(l.funded_at AS DATE) AS funding_day, count(*) AS funded_applications,
       CAST(sum(a.requested_amount) AS DECIMAL(28,3)) AS requested_total
FROM lifecycle l JOIN stg_apps a USING (application_id)
WHERE l.funded_at IS NOT NULL
GROUP BY 1
