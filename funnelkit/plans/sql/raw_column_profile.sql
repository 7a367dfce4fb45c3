SELECT 'loan_products' AS table_name, 'product_type' AS column_name, count(*) AS row_count, count(*) - count(product_type) AS null_count, count(*) FILTER (WHERE trim(product_type, ' ') = '') AS blank_count, count(DISTINCT product_type) AS distinct_count FROM loan_products
UNION ALL SELECT 'loan_products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) - count(product_name) AS null_count, count(*) FILTER (WHERE trim(product_name, ' ') = '') AS blank_count, count(DISTINCT product_name) AS distinct_count FROM loan_products
UNION ALL SELECT 'loan_products' AS table_name, 'product_category' AS column_name, count(*) AS row_count, count(*) - count(product_category) AS null_count, count(*) FILTER (WHERE trim(product_category, ' ') = '') AS blank_count, count(DISTINCT product_category) AS distinct_count FROM loan_products
UNION ALL SELECT 'loan_products' AS table_name, 'min_amount' AS column_name, count(*) AS row_count, count(*) - count(min_amount) AS null_count, 0 AS blank_count, count(DISTINCT min_amount) AS distinct_count FROM loan_products
UNION ALL SELECT 'loan_products' AS table_name, 'max_amount' AS column_name, count(*) AS row_count, count(*) - count(max_amount) AS null_count, 0 AS blank_count, count(DISTINCT max_amount) AS distinct_count FROM loan_products
UNION ALL SELECT 'loan_products' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, 0 AS blank_count, count(DISTINCT is_active) AS distinct_count FROM loan_products
UNION ALL SELECT 'loan_applications' AS table_name, 'application_id' AS column_name, count(*) AS row_count, count(*) - count(application_id) AS null_count, count(*) FILTER (WHERE trim(application_id, ' ') = '') AS blank_count, count(DISTINCT application_id) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'applicant_id' AS column_name, count(*) AS row_count, count(*) - count(applicant_id) AS null_count, count(*) FILTER (WHERE trim(applicant_id, ' ') = '') AS blank_count, count(DISTINCT applicant_id) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'product_type' AS column_name, count(*) AS row_count, count(*) - count(product_type) AS null_count, count(*) FILTER (WHERE trim(product_type, ' ') = '') AS blank_count, count(DISTINCT product_type) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'channel' AS column_name, count(*) AS row_count, count(*) - count(channel) AS null_count, count(*) FILTER (WHERE trim(channel, ' ') = '') AS blank_count, count(DISTINCT channel) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'requested_amount' AS column_name, count(*) AS row_count, count(*) - count(requested_amount) AS null_count, 0 AS blank_count, count(DISTINCT requested_amount) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, 0 AS blank_count, count(DISTINCT created_at) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'attributes' AS column_name, count(*) AS row_count, count(*) - count(attributes) AS null_count, count(*) FILTER (WHERE trim(attributes, ' ') = '') AS blank_count, count(DISTINCT attributes) AS distinct_count FROM loan_applications
UNION ALL SELECT 'status_events' AS table_name, 'event_id' AS column_name, count(*) AS row_count, count(*) - count(event_id) AS null_count, count(*) FILTER (WHERE trim(event_id, ' ') = '') AS blank_count, count(DISTINCT event_id) AS distinct_count FROM status_events
UNION ALL SELECT 'status_events' AS table_name, 'application_id' AS column_name, count(*) AS row_count, count(*) - count(application_id) AS null_count, count(*) FILTER (WHERE trim(application_id, ' ') = '') AS blank_count, count(DISTINCT application_id) AS distinct_count FROM status_events
UNION ALL SELECT 'status_events' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE trim(status, ' ') = '') AS blank_count, count(DISTINCT status) AS distinct_count FROM status_events
UNION ALL SELECT 'status_events' AS table_name, 'status_at' AS column_name, count(*) AS row_count, count(*) - count(status_at) AS null_count, 0 AS blank_count, count(DISTINCT status_at) AS distinct_count FROM status_events
UNION ALL SELECT 'status_events' AS table_name, 'decision_outcome' AS column_name, count(*) AS row_count, count(*) - count(decision_outcome) AS null_count, count(*) FILTER (WHERE trim(decision_outcome, ' ') = '') AS blank_count, count(DISTINCT decision_outcome) AS distinct_count FROM status_events
UNION ALL SELECT 'status_events' AS table_name, 'decline_reason_code' AS column_name, count(*) AS row_count, count(*) - count(decline_reason_code) AS null_count, count(*) FILTER (WHERE trim(decline_reason_code, ' ') = '') AS blank_count, count(DISTINCT decline_reason_code) AS distinct_count FROM status_events
UNION ALL SELECT 'status_events' AS table_name, 'event_source' AS column_name, count(*) AS row_count, count(*) - count(event_source) AS null_count, count(*) FILTER (WHERE trim(event_source, ' ') = '') AS blank_count, count(DISTINCT event_source) AS distinct_count FROM status_events
UNION ALL SELECT 'status_events' AS table_name, 'received_at' AS column_name, count(*) AS row_count, count(*) - count(received_at) AS null_count, 0 AS blank_count, count(DISTINCT received_at) AS distinct_count FROM status_events
