SELECT submitted,
       reached_underwriting,
       round(100.0::DOUBLE * reached_underwriting / nullif(submitted, 0), 1) AS pct_to_underwriting,
       reached_decision,
       round(100.0::DOUBLE * reached_decision / nullif(reached_underwriting, 0), 1) AS pct_underwriting_to_decision,
       funded,
       round(100.0::DOUBLE * funded / nullif(reached_decision, 0), 1) AS pct_decision_to_funded,
       round(100.0::DOUBLE * funded / nullif(submitted, 0), 1) AS pct_overall_conversion
FROM (
    SELECT count(*) AS submitted,
           count(*) FILTER (WHERE underwriting_started_at IS NOT NULL) AS reached_underwriting,
           count(*) FILTER (WHERE first_decisioned_at IS NOT NULL) AS reached_decision,
           count(*) FILTER (WHERE is_funded) AS funded
    FROM fact
) s
