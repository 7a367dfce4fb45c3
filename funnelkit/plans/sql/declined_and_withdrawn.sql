SELECT application_id, final_decision_at, withdrawn_at FROM fact WHERE is_declined AND is_withdrawn
