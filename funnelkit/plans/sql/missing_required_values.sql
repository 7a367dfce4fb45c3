SELECT 'stage_applications' AS relation, 'application_id' AS column_name, count(*) FILTER (WHERE application_id IS NULL) AS null_rows FROM stg_apps
UNION ALL SELECT 'stage_applications', 'applicant_id', count(*) FILTER (WHERE applicant_id IS NULL) FROM stg_apps
UNION ALL SELECT 'stage_applications', 'product_type', count(*) FILTER (WHERE product_type IS NULL) FROM stg_apps
UNION ALL SELECT 'stage_applications', 'channel', count(*) FILTER (WHERE channel IS NULL) FROM stg_apps
UNION ALL SELECT 'stage_applications', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM stg_apps
UNION ALL SELECT 'stage_status_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM stg_events
UNION ALL SELECT 'stage_status_events', 'application_id', count(*) FILTER (WHERE application_id IS NULL) FROM stg_events
UNION ALL SELECT 'stage_status_events', 'status', count(*) FILTER (WHERE status IS NULL) FROM stg_events
UNION ALL SELECT 'stage_status_events', 'status_at', count(*) FILTER (WHERE status_at IS NULL) FROM stg_events
UNION ALL SELECT 'product_dimension', 'product_type', count(*) FILTER (WHERE product_type IS NULL) FROM stg_products
