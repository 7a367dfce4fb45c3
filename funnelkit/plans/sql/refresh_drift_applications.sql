-- with _refresh
SELECT application_id,
       r.application_id IS NOT NULL AS in_refreshed,
       b.application_id IS NOT NULL AS in_rebuild,
       list_filter([
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.submitted_at IS DISTINCT FROM b.submitted_at THEN 'submitted_at' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.underwriting_started_at IS DISTINCT FROM b.underwriting_started_at THEN 'underwriting_started_at' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.first_decisioned_at IS DISTINCT FROM b.first_decisioned_at THEN 'first_decisioned_at' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.final_decision_at IS DISTINCT FROM b.final_decision_at THEN 'final_decision_at' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.decision_count IS DISTINCT FROM b.decision_count THEN 'decision_count' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.final_decision_outcome IS DISTINCT FROM b.final_decision_outcome THEN 'final_decision_outcome' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.final_decline_reason_code IS DISTINCT FROM b.final_decline_reason_code THEN 'final_decline_reason_code' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.funded_at IS DISTINCT FROM b.funded_at THEN 'funded_at' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.withdrawn_at IS DISTINCT FROM b.withdrawn_at THEN 'withdrawn_at' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.expired_at IS DISTINCT FROM b.expired_at THEN 'expired_at' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.current_status IS DISTINCT FROM b.current_status THEN 'current_status' END,
           CASE WHEN r.application_id IS NULL OR b.application_id IS NULL OR r.current_status_at IS DISTINCT FROM b.current_status_at THEN 'current_status_at' END
       ], lambda x: x IS NOT NULL) AS differing_columns
FROM new_funnel r FULL OUTER JOIN lifecycle b USING (application_id)
WHERE r.application_id IS NULL OR b.application_id IS NULL
   OR (r.submitted_at, r.underwriting_started_at, r.first_decisioned_at, r.final_decision_at, r.decision_count,
       r.final_decision_outcome, r.final_decline_reason_code, r.funded_at, r.withdrawn_at, r.expired_at,
       r.current_status, r.current_status_at)
      IS DISTINCT FROM
      (b.submitted_at, b.underwriting_started_at, b.first_decisioned_at, b.final_decision_at, b.decision_count,
       b.final_decision_outcome, b.final_decline_reason_code, b.funded_at, b.withdrawn_at, b.expired_at,
       b.current_status, b.current_status_at)
