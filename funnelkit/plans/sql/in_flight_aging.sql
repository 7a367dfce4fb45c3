SELECT current_status,
       CASE WHEN current_status_at IS NULL THEN 'no_activity'
            WHEN current_status_at <= TIMESTAMP '2026-07-15 00:00:00' AND current_status_at > TIMESTAMP '2026-07-14 00:00:00' THEN '0-1d'
            WHEN current_status_at <= TIMESTAMP '2026-07-14 00:00:00' AND current_status_at > TIMESTAMP '2026-07-12 00:00:00' THEN '1-3d'
            WHEN current_status_at <= TIMESTAMP '2026-07-12 00:00:00' AND current_status_at > TIMESTAMP '2026-07-08 00:00:00' THEN '3-7d'
            WHEN current_status_at <= TIMESTAMP '2026-07-08 00:00:00' AND current_status_at > TIMESTAMP '2026-07-01 00:00:00' THEN '7-14d'
            WHEN current_status_at <= TIMESTAMP '2026-07-01 00:00:00' THEN '14d+'
            ELSE 'future' END AS age_bucket,
       count(*) AS applications,
       CAST(sum(requested_amount) AS DECIMAL(28,3)) AS requested_total,
       min(current_status_at) AS oldest_activity_at
FROM fact
WHERE NOT is_terminal
GROUP BY 1, 2
