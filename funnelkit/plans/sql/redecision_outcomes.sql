SELECT first_outcome, final_outcome,
       count(*) AS applications,
       avg(epoch_us(final_at) - epoch_us(first_at)) / 86400000000.0 AS avg_days_between
FROM (
    SELECT application_id,
           max(CASE WHEN rn_first = 1 THEN decision_outcome END) AS first_outcome,
           max(CASE WHEN rn_first = 1 THEN status_at END) AS first_at,
           max(CASE WHEN rn_last = 1 THEN decision_outcome END) AS final_outcome,
           max(CASE WHEN rn_last = 1 THEN status_at END) AS final_at,
           count(*) AS n
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY application_id ORDER BY status_at ASC NULLS LAST, event_id ASC) AS rn_first,
               row_number() OVER (PARTITION BY application_id ORDER BY status_at DESC NULLS LAST, event_id DESC) AS rn_last
        FROM stg_events
        WHERE application_id IS NOT NULL AND status = 'DECISIONED'
    ) d
    GROUP BY application_id
) a
WHERE n >= 2
GROUP BY 1, 2
