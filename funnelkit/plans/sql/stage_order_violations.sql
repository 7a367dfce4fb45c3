SELECT application_id, 'hours_submitted_to_underwriting' AS step, hours_submitted_to_underwriting AS hours FROM fact WHERE hours_submitted_to_underwriting < 0
UNION ALL SELECT application_id, 'hours_underwriting_to_decision', hours_underwriting_to_decision FROM fact WHERE hours_underwriting_to_decision < 0
UNION ALL SELECT application_id, 'hours_decision_to_funded', hours_decision_to_funded FROM fact WHERE hours_decision_to_funded < 0
