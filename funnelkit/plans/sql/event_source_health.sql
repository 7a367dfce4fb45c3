SELECT regexp_replace(event_source, '_retry$', '') AS source,
       count(*) AS rows,
       count(DISTINCT event_id) AS distinct_events,
       count(*) - count(DISTINCT event_id) AS replayed_rows,
       count(*) FILTER (WHERE event_source LIKE '%\_retry' ESCAPE '\') AS retry_rows,
       count(*) FILTER (WHERE received_at - status_at > INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE received_at - status_at > INTERVAL 3 DAY) AS beyond_lookback_rows,
       count(*) FILTER (WHERE status_at > received_at) AS future_rows,
       count(*) FILTER (WHERE status_at IS NULL) AS missing_time_rows
FROM status_events
GROUP BY 1
