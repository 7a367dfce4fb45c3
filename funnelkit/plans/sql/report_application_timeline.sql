, numbered_events AS (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY status_at ASC NULLS LAST, event_id ASC) AS s
    FROM stg_events
    WHERE application_id = 'APP-000000000002'
),
record_copies AS (
    SELECT application_id, product_type, channel,
           row_number() OVER (PARTITION BY application_id ORDER BY product_type ASC NULLS FIRST, channel ASC NULLS FIRST) AS j,
           count(*) OVER (PARTITION BY application_id) AS c
    FROM stg_apps
    WHERE application_id = 'APP-000000000002'
)
SELECT CAST((e.s - 1) * coalesce(r.c, 1) + coalesce(r.j, 1) AS BIGINT) AS event_sequence_number,
       e.status, e.status_at, e.decision_outcome, e.decline_reason_code, e.event_source
FROM numbered_events e
LEFT JOIN record_copies r ON r.application_id = e.application_id
ORDER BY event_sequence_number
