SELECT d.channel,
       count(*) AS declined,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM fact a
           WHERE a.applicant_id = d.applicant_id
             AND a.created_at > d.final_decision_at
             AND a.created_at <= d.final_decision_at + INTERVAL 90 DAY)) AS reapplied_90d,
       round(100.0::DOUBLE * count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM fact a
           WHERE a.applicant_id = d.applicant_id
             AND a.created_at > d.final_decision_at
             AND a.created_at <= d.final_decision_at + INTERVAL 90 DAY)) / count(*), 1) AS pct_reapplied
FROM fact d
WHERE d.is_declined AND d.final_decision_at IS NOT NULL AND d.applicant_id IS NOT NULL
GROUP BY d.channel
