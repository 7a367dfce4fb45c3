SELECT date_trunc('hour', status_at) AS window_start,
       date_trunc('hour', status_at) + INTERVAL 1 HOUR AS window_end,
       status,
       count(DISTINCT event_id) AS events
FROM stg_events
WHERE status IS NOT NULL AND status_at IS NOT NULL
GROUP BY 1, 2, 3
