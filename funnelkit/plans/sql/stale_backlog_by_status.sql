SELECT current_status, is_stale,
       count(*) AS applications,
       min(current_status_at) AS oldest_activity_at,
       CAST(sum(requested_amount) AS DECIMAL(28,3)) AS requested_total
FROM fact
WHERE NOT is_terminal
GROUP BY 1, 2
