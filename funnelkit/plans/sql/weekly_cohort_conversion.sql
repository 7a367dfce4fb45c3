SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS cohort_week,
       count(*) AS submitted,
       count(*) FILTER (WHERE underwriting_started_at IS NOT NULL) AS reached_underwriting,
       count(*) FILTER (WHERE first_decisioned_at IS NOT NULL) AS reached_decision,
       count(*) FILTER (WHERE is_funded) AS funded,
       count(*) FILTER (WHERE is_withdrawn) AS withdrawn,
       count(*) FILTER (WHERE is_expired) AS expired,
       count(*) FILTER (WHERE is_declined) AS declined,
       count(*) FILTER (WHERE NOT is_terminal) AS still_open,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_funded) / count(*), 1) AS pct_funded
FROM fact
WHERE submitted_at IS NOT NULL
GROUP BY 1
