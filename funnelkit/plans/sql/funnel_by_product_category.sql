SELECT p.product_category, p.is_active,
       count(*) AS submitted,
       count(*) FILTER (WHERE f.underwriting_started_at IS NOT NULL) AS reached_underwriting,
       count(*) FILTER (WHERE f.first_decisioned_at IS NOT NULL) AS reached_decision,
       count(*) FILTER (WHERE f.is_funded) AS funded,
       round(100.0::DOUBLE * count(*) FILTER (WHERE f.is_funded) / count(*), 1) AS pct_overall_conversion
FROM fact f LEFT JOIN stg_products p ON f.product_type = p.product_type
GROUP BY p.product_category, p.is_active
