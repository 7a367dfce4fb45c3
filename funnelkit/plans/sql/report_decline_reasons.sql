SELECT final_decline_reason_code,
       count(*) AS declined_applications,
       round(100.0::DOUBLE * count(*) / sum(count(*)) OVER (), 1) AS pct_of_declines
FROM fact
WHERE is_declined
GROUP BY final_decline_reason_code
ORDER BY declined_applications DESC
