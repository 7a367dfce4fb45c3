SELECT decision_outcome, count(*) AS n_records FROM stg_events
WHERE decision_outcome IS NOT NULL AND decision_outcome NOT IN ('APPROVED', 'DECLINED') GROUP BY 1
