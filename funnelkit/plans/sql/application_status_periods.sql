-- A running count of status changes names the periods.
SELECT application_id,
       row_number() OVER w AS period_number,
       status,
       valid_from,
       lead(valid_from) OVER w AS valid_to,
       events
FROM (
    SELECT application_id, period, any_value(status) AS status, min(status_at) AS valid_from,
           count(DISTINCT event_id) AS events
    FROM (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY application_id ORDER BY status_at, event_id ROWS UNBOUNDED PRECEDING) AS period
        FROM (
            SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY application_id ORDER BY status_at, event_id) AS changed
            FROM (SELECT DISTINCT application_id, event_id, status, status_at FROM stg_events)
            WHERE application_id IS NOT NULL AND status IS NOT NULL AND status_at IS NOT NULL
        )
    )
    GROUP BY application_id, period
)
WINDOW w AS (PARTITION BY application_id ORDER BY period)
