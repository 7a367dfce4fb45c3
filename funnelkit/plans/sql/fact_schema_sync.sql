-- with _refresh
SELECT * EXCLUDE (origin, hours_submitted_to_funded, is_stale),
       CASE WHEN origin = 'rebuilt' THEN hours_submitted_to_funded END AS hours_submitted_to_funded,
       is_stale
FROM refreshed_fact
