SELECT 'loan_products' AS table_name, count(*) AS row_count FROM loan_products
UNION ALL SELECT 'loan_applications', count(*) FROM loan_applications
UNION ALL SELECT 'status_events', count(*) FROM status_events
