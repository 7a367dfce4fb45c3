-- Every segment of a month is laid against the same segment a month before.
, cohorts AS (
    SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS m, product_type, channel,
           count(*) AS n, 100.0::DOUBLE * count(*) FILTER (is_funded) / count(*) AS c
    FROM fact WHERE submitted_at IS NOT NULL GROUP BY ALL
),
totals AS (SELECT m, sum(n) AS n, sum(n * c) / sum(n) AS c FROM cohorts GROUP BY m),
segments AS (
    SELECT DISTINCT t.m AS cohort_month, s.product_type, s.channel, t.n AS all_n, p.n AS all_n0, p.c AS all_c0
    FROM totals t JOIN totals p ON p.m = t.m - INTERVAL 1 MONTH JOIN cohorts s ON s.m IN (t.m, p.m)
)
SELECT cohort_month, g.product_type, g.channel,
       coalesce(a.n, 0) AS submitted, coalesce(b.n, 0) AS previous_submitted,
       round((coalesce(a.n, 0) / all_n - coalesce(b.n, 0) / all_n0) * (coalesce(b.c, all_c0) - all_c0), 4) AS mix_effect,
       round(coalesce(a.n / all_n * (a.c - coalesce(b.c, all_c0)), 0), 4) AS rate_effect
FROM segments g
LEFT JOIN cohorts a ON a.m = cohort_month AND a.product_type IS NOT DISTINCT FROM g.product_type
     AND a.channel IS NOT DISTINCT FROM g.channel
LEFT JOIN cohorts b ON b.m = cohort_month - INTERVAL 1 MONTH AND b.product_type IS NOT DISTINCT FROM g.product_type
     AND b.channel IS NOT DISTINCT FROM g.channel
