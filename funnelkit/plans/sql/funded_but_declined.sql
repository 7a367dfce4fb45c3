SELECT application_id, funded_at, final_decision_at, final_decline_reason_code FROM fact WHERE is_funded AND is_declined
