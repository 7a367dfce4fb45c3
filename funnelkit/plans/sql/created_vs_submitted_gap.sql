SELECT a.application_id, a.created_at, d.first_status_at AS first_submitted_at,
       date_diff('minute', a.created_at, d.first_status_at) AS gap_minutes
FROM stg_apps a
JOIN status_history d ON a.application_id = d.application_id AND d.status = 'SUBMITTED'
WHERE a.created_at IS NOT NULL AND d.first_status_at IS NOT NULL
  AND abs(date_diff('minute', a.created_at, d.first_status_at)) > 5
