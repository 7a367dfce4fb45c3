SELECT f.*, l.current_status, l.current_status_at
FROM (
    SELECT application_id,
           min(status_at) FILTER (WHERE status = 'SUBMITTED') AS submitted_at,
           min(status_at) FILTER (WHERE status = 'UNDERWRITING') AS underwriting_started_at,
           min(status_at) FILTER (WHERE status = 'DECISIONED') AS first_decisioned_at,
           max(status_at) FILTER (WHERE status = 'DECISIONED') AS final_decision_at,
           nullif(count(*) FILTER (WHERE status = 'DECISIONED'), 0) AS decision_count,
           arg_max_null(decision_outcome, (status_at, event_id)) FILTER (WHERE status = 'DECISIONED') AS final_decision_outcome,
           arg_max_null(decline_reason_code, (status_at, event_id)) FILTER (WHERE status = 'DECISIONED') AS final_decline_reason_code,
           min(status_at) FILTER (WHERE status = 'FUNDED') AS funded_at,
           min(status_at) FILTER (WHERE status = 'WITHDRAWN') AS withdrawn_at,
           min(status_at) FILTER (WHERE status = 'EXPIRED') AS expired_at
    FROM stg_events
    WHERE application_id IS NOT NULL
      AND received_at <= TIMESTAMP '2026-04-01 00:00:00' AND status_at <= TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY application_id
) f
JOIN (
    SELECT application_id,
           arg_max_null(status, (status_at, event_id)) AS current_status,
           max(status_at) AS current_status_at
    FROM stg_events
    WHERE application_id IS NOT NULL
      AND received_at <= TIMESTAMP '2026-04-01 00:00:00' AND status_at <= TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY application_id
) l USING (application_id)
