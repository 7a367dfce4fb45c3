SELECT channel,
       count(*) AS funded_applications,
       round(avg(hours_submitted_to_funded), 1) AS avg_hours_submitted_to_funded,
       round(median(hours_submitted_to_funded), 1) AS median_hours_submitted_to_funded,
       round(avg(hours_underwriting_to_decision), 1) AS avg_hours_underwriting_to_decision
FROM fact
WHERE is_funded
GROUP BY channel
ORDER BY avg_hours_submitted_to_funded DESC
