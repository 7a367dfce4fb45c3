SELECT CAST(submitted_at AS DATE) AS day, channel,
       count(*) AS submitted,
       count(*) FILTER (WHERE is_funded) AS funded,
       CAST(sum(requested_amount) AS DECIMAL(28,3)) AS requested_total
FROM fact
WHERE submitted_at IS NOT NULL
GROUP BY 1, 2
