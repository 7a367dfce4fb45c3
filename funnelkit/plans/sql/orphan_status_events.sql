SELECT e.* FROM stg_events e
WHERE e.application_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM loan_applications a WHERE a.application_id = e.application_id)
