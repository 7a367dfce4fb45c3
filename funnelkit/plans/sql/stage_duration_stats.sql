SELECT s.step,
       count(v.hours) AS applications,
       avg(v.hours) AS avg_hours,
       quantile_cont(v.hours, 0.5) AS median_hours,
       quantile_cont(v.hours, 0.9) AS p90_hours,
       min(v.hours) AS min_hours,
       max(v.hours) AS max_hours
FROM (VALUES ('hours_submitted_to_underwriting'), ('hours_underwriting_to_decision'),
             ('hours_decision_to_funded'), ('hours_submitted_to_funded')) s(step)
LEFT JOIN (
    SELECT 'hours_submitted_to_underwriting' AS step, hours_submitted_to_underwriting AS hours FROM fact
    UNION ALL SELECT 'hours_underwriting_to_decision', hours_underwriting_to_decision FROM fact
    UNION ALL SELECT 'hours_decision_to_funded', hours_decision_to_funded FROM fact
    UNION ALL SELECT 'hours_submitted_to_funded', hours_submitted_to_funded FROM fact
) v ON s.step = v.step AND v.hours IS NOT NULL
GROUP BY s.step
