SELECT product_type,
       CAST(date_trunc('month', first_decisioned_at) AS DATE) AS decision_month,
       count(*) AS decided_applications,
       count(hours_underwriting_to_decision) AS with_underwriting,
       round(avg(hours_underwriting_to_decision), 1) AS avg_hours_underwriting_to_decision,
       round(median(hours_underwriting_to_decision), 1) AS median_hours_underwriting_to_decision
FROM fact
WHERE first_decisioned_at IS NOT NULL
GROUP BY 1, 2
