SELECT application_id, applicant_id, channel, current_status, current_status_at, requested_amount, is_stale
FROM fact
WHERE NOT is_terminal
ORDER BY current_status_at ASC NULLS LAST
