SELECT application_id, count(*) AS n_records FROM loan_applications WHERE application_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
