SELECT application_id, current_status, furthest_stage_reached,
       application_id IN (SELECT application_id FROM lifecycle) AS has_events
FROM fact
WHERE submitted_at IS NULL OR current_status IS NULL
