SELECT event_id, application_id, reasons
FROM (
    SELECT e.event_id, e.application_id,
           list_filter([
               CASE WHEN e.application_id IS NULL THEN 'missing_application_id' END,
               CASE WHEN e.status IS NULL THEN 'missing_status' END,
               CASE WHEN e.status IS NOT NULL AND e.status NOT IN ('SUBMITTED','UNDERWRITING','DECISIONED','FUNDED','WITHDRAWN','EXPIRED') THEN 'unlisted_status' END,
               CASE WHEN e.status_at IS NULL THEN 'missing_status_at' END,
               CASE WHEN e.application_id IS NOT NULL
                         AND NOT EXISTS (SELECT 1 FROM loan_applications a WHERE a.application_id = e.application_id) THEN 'orphan' END,
               CASE WHEN e.decision_outcome IS NOT NULL AND e.decision_outcome NOT IN ('APPROVED','DECLINED') THEN 'unlisted_outcome' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM stg_events e
) q
WHERE len(reasons) > 0
