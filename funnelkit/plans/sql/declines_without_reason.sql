SELECT application_id, final_decision_at FROM fact WHERE is_declined AND final_decline_reason_code IS NULL
