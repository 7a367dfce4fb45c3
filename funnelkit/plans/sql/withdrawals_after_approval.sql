SELECT channel, product_type,
       count(*) AS approved,
       count(*) FILTER (WHERE withdrawn_at IS NOT NULL AND withdrawn_at >= final_decision_at AND funded_at IS NULL) AS withdrawn_after_approval,
       round(100.0::DOUBLE * count(*) FILTER (WHERE withdrawn_at IS NOT NULL AND withdrawn_at >= final_decision_at AND funded_at IS NULL) / count(*), 1) AS pct_withdrawn
FROM fact
WHERE final_decision_outcome = 'APPROVED'
GROUP BY 1, 2
