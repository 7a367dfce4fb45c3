SELECT status, count(*) AS n_records FROM stg_events
WHERE status IS NOT NULL AND status NOT IN ('SUBMITTED', 'UNDERWRITING', 'DECISIONED', 'FUNDED', 'WITHDRAWN', 'EXPIRED') GROUP BY 1
