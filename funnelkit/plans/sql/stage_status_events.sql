SELECT * FROM stg_events
