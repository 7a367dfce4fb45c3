SELECT product_type, CAST(date_trunc('week', first_decisioned_at) AS DATE) AS decision_week,
       count(*) AS decided_applications,
       count(*) FILTER (epoch_us(first_decisioned_at) - epoch_us(underwriting_started_at) > 48 * 3600000000) AS late_applications,
       round(100.0::DOUBLE * late_applications / decided_applications, 1) AS pct_late
FROM fact
WHERE underwriting_started_at IS NOT NULL AND first_decisioned_at IS NOT NULL
GROUP BY 1, 2
