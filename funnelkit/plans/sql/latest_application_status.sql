SELECT * FROM (SELECT application_id, current_status, current_status_at FROM lifecycle)
