SELECT CAST(received_at AS DATE) AS arrival_day,
       count(*) AS arrived,
       count(*) FILTER (WHERE received_at - status_at > INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (WHERE received_at - status_at > INTERVAL 3 DAY) AS late_3d,
       CAST(floor(max(epoch_us(received_at) - epoch_us(status_at)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM status_events
WHERE status_at IS NOT NULL
GROUP BY 1
