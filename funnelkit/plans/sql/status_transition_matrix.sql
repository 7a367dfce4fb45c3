SELECT from_status, to_status,
       count(*) AS transitions,
       count(DISTINCT application_id) AS applications,
       avg(epoch_us(to_at) - epoch_us(from_at)) / 3600000000.0 AS avg_hours_between
FROM (
    SELECT application_id, status AS to_status, status_at AS to_at,
           lag(status) OVER w AS from_status, lag(status_at) OVER w AS from_at,
           row_number() OVER w AS rn
    FROM stg_events
    WHERE application_id IS NOT NULL
    WINDOW w AS (PARTITION BY application_id ORDER BY status_at ASC NULLS LAST, event_id ASC)
) p
WHERE rn > 1
GROUP BY 1, 2
