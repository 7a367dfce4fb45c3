SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS cohort_month,
       count(*) AS applications,
       count(*) FILTER (WHERE funded_at IS NOT NULL AND funded_at - submitted_at <= INTERVAL 1 DAY) AS funded_1d,
       count(*) FILTER (WHERE funded_at IS NOT NULL AND funded_at - submitted_at <= INTERVAL 7 DAY) AS funded_7d,
       count(*) FILTER (WHERE funded_at IS NOT NULL AND funded_at - submitted_at <= INTERVAL 14 DAY) AS funded_14d,
       count(*) FILTER (WHERE funded_at IS NOT NULL AND funded_at - submitted_at <= INTERVAL 30 DAY) AS funded_30d,
       count(*) FILTER (WHERE is_funded) AS funded_ever
FROM fact
WHERE submitted_at IS NOT NULL
GROUP BY 1
