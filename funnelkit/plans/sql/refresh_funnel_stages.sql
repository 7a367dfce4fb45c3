-- with _refresh
SELECT * FROM new_funnel
