SELECT DISTINCT ON (event_id) * FROM status_events ORDER BY event_id
