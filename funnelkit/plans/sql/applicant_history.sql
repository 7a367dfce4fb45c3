SELECT applicant_id,
       count(DISTINCT application_id) AS applications,
       count(DISTINCT application_id) FILTER (WHERE is_funded) AS funded_applications,
       count(DISTINCT application_id) FILTER (WHERE is_declined) AS declined_applications,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM fact
WHERE applicant_id IS NOT NULL
GROUP BY applicant_id
