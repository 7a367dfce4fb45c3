SELECT a.application_id, a.product_type, a.channel, a.created_at, a.requested_amount
FROM stg_apps a
WHERE a.product_type IN (SELECT product_type FROM stg_products WHERE NOT is_active)
