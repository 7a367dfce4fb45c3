, single AS (
    SELECT * FROM (SELECT DISTINCT * FROM fact) QUALIFY count(*) OVER (PARTITION BY application_id) = 1
)
SELECT * FROM single
WHERE applicant_id IS NOT NULL AND created_at IS NOT NULL AND submitted_at IS NOT NULL
  AND product_type IN (SELECT product_type FROM stg_products)
  AND channel IN ('web', 'mobile', 'branch', 'partner')
  AND ifnull(requested_amount, 0) >= 0
  AND current_status IN ('SUBMITTED', 'UNDERWRITING', 'DECISIONED', 'FUNDED', 'WITHDRAWN', 'EXPIRED')
  AND ifnull(final_decision_outcome, 'APPROVED') IN ('APPROVED', 'DECLINED')
  AND (is_declined IS NOT TRUE OR (NOT is_funded AND NOT is_withdrawn AND final_decline_reason_code IS NOT NULL))
