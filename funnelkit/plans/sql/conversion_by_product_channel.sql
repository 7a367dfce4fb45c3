SELECT product_type, channel,
       count(*) AS submitted,
       count(*) FILTER (WHERE underwriting_started_at IS NOT NULL) AS reached_underwriting,
       count(*) FILTER (WHERE first_decisioned_at IS NOT NULL) AS reached_decision,
       count(*) FILTER (WHERE is_funded) AS funded,
       count(*) FILTER (WHERE is_declined) AS declined,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_funded) / count(*), 1) AS pct_overall_conversion
FROM fact
GROUP BY product_type, channel
