-- Each month's entries found anew from the events that had arrived when it ended.
, listed AS (
    SELECT *, date_trunc('month', status_at) AS status_month FROM stg_events
    WHERE application_id IS NOT NULL AND status_at IS NOT NULL
      AND status IN ('SUBMITTED', 'UNDERWRITING', 'DECISIONED', 'FUNDED', 'WITHDRAWN', 'EXPIRED')
),
months AS (SELECT DISTINCT status_month AS month FROM listed),
known_then AS (
    SELECT month, application_id, status
    FROM months JOIN listed ON received_at < month + INTERVAL 1 MONTH
    GROUP BY month, application_id, status HAVING date_trunc('month', min(status_at)) = month
),
known_now AS (
    SELECT date_trunc('month', min(status_at)) AS month, application_id, status FROM listed GROUP BY application_id, status
)
SELECT CAST(month AS DATE) AS month, status,
       count(t.application_id) AS at_month_end,
       count(n.application_id) AS known_now,
       count(*) FILTER (t.application_id IS NULL) AS added,
       count(*) FILTER (n.application_id IS NULL) AS removed
FROM known_then t FULL JOIN known_now n USING (month, application_id, status)
GROUP BY month, status
