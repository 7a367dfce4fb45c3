SELECT DISTINCT application_id
FROM stg_events
WHERE application_id IS NOT NULL
  AND (
    (SELECT max(status_at) FROM stg_events
     WHERE application_id IS NOT NULL AND received_at < TIMESTAMP '2026-05-01 00:00:00') IS NULL
    OR status_at >= (SELECT max(status_at) FROM stg_events
                     WHERE application_id IS NOT NULL AND received_at < TIMESTAMP '2026-05-01 00:00:00') - INTERVAL 3 DAY
  )
