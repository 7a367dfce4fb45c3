SELECT CAST(row_number() OVER (ORDER BY events DESC, application_id ASC) AS INTEGER) AS position, *
FROM (
    SELECT application_id,
           count(*) AS events,
           count(DISTINCT event_id) AS distinct_events,
           count(*) FILTER (WHERE status = 'DECISIONED') AS decisions,
           min(status_at) AS first_status_at,
           max(status_at) AS last_status_at
    FROM stg_events
    WHERE application_id IS NOT NULL
    GROUP BY application_id
) a
ORDER BY events DESC, application_id ASC
LIMIT 20
