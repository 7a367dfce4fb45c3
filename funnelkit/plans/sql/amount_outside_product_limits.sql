SELECT a.application_id, a.product_type, a.requested_amount, p.min_amount, p.max_amount, p.is_active
FROM stg_apps a JOIN stg_products p ON a.product_type = p.product_type
WHERE a.requested_amount IS NOT NULL AND (a.requested_amount < p.min_amount OR a.requested_amount > p.max_amount)
