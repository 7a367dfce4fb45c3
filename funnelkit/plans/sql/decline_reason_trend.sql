SELECT CAST(date_trunc('month', final_decision_at) AS DATE) AS decision_month,
       final_decline_reason_code,
       count(*) AS declined_applications,
       round(100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', final_decision_at) AS DATE)), 1) AS pct_of_month
FROM fact
WHERE is_declined AND final_decision_at IS NOT NULL
GROUP BY 1, 2
