SELECT event_id, count(*) AS n_records FROM status_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
