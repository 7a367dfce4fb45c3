SELECT * FROM stg_events WHERE status = 'DECISIONED' AND decision_outcome IS NULL
