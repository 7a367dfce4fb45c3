-- with _refresh
SELECT * EXCLUDE (origin) FROM refreshed_fact
