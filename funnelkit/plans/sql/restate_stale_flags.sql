-- with _refresh
SELECT application_id, current_status, current_status_at,
       is_stale AS stored_is_stale,
       current_status_at < TIMESTAMP '2026-08-01 00:00:00' - INTERVAL 14 DAY AS is_stale
FROM refreshed_fact
WHERE NOT is_terminal
