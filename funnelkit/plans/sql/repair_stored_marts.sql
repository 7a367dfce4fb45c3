-- with _refresh
, aged_fact AS (
    SELECT * REPLACE (NOT is_terminal AND current_status_at < TIMESTAMP '2026-08-01 00:00:00' - INTERVAL 14 DAY AS is_stale)
    FROM fact
),
compared AS (
    SELECT 'funnel_stages' AS mart, application_id, was, now
    FROM (SELECT application_id, list_sort(list(f::VARCHAR)) AS was FROM new_funnel f GROUP BY ALL)
    FULL JOIN (SELECT application_id, list_sort(list(f::VARCHAR)) AS now FROM lifecycle f GROUP BY ALL) USING (application_id)
    UNION ALL
    SELECT 'application_fact', application_id, was, now
    FROM (SELECT application_id, list_sort(list(f::VARCHAR)) AS was FROM (SELECT * EXCLUDE (origin) FROM refreshed_fact) f GROUP BY ALL)
    FULL JOIN (SELECT application_id, list_sort(list(f::VARCHAR)) AS now FROM aged_fact f GROUP BY ALL) USING (application_id)
)
SELECT mart, action, count(*) FILTER (action = CASE
           WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' WHEN was = now THEN 'kept' ELSE 'replaced' END) AS applications
FROM compared, (SELECT unnest(['added', 'removed', 'replaced', 'kept']) AS action)
GROUP BY mart, action
