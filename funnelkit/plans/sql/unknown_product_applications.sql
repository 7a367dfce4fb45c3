SELECT a.* FROM stg_apps a
WHERE a.product_type IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_type = a.product_type)
