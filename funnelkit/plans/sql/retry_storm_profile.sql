SELECT application_id, CAST(status_at AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE event_source LIKE '%\_retry' ESCAPE '\') AS retried,
       count(DISTINCT event_id) AS distinct_events,
       count(*) FILTER (WHERE status = 'DECISIONED') AS decisions
FROM stg_events
WHERE application_id IN (
    SELECT application_id FROM stg_events WHERE application_id IS NOT NULL
    GROUP BY application_id ORDER BY count(*) DESC, application_id ASC LIMIT 20
)
GROUP BY 1, 2
