-- The applications open at each submission, by comparing an applicant's applications.
, spans AS (
    SELECT DISTINCT applicant_id, application_id, submitted_at,
           least(funded_at, withdrawn_at, expired_at, if(is_declined, final_decision_at, NULL)) AS closed_at
    FROM fact WHERE applicant_id IS NOT NULL AND submitted_at IS NOT NULL
),
at_submission AS (
    SELECT s.applicant_id, s.submitted_at, count(DISTINCT o.application_id) AS n_open
    FROM spans s JOIN spans o ON o.applicant_id = s.applicant_id
         AND o.submitted_at <= s.submitted_at AND (o.closed_at IS NULL OR o.closed_at > s.submitted_at)
    GROUP BY ALL
)
SELECT applicant_id, n AS applications, peak_open, peak_from
FROM (SELECT applicant_id, count(DISTINCT application_id) AS n FROM spans GROUP BY ALL)
JOIN (
    SELECT applicant_id, max(n_open) AS peak_open, arg_min(submitted_at, (-n_open, submitted_at)) AS peak_from
    FROM at_submission GROUP BY ALL
) USING (applicant_id)
WHERE peak_open >= 2
