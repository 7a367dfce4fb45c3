-- Shared CTEs of the refresh statements (prepended by those files). The state before a
-- refresh is what the shared CTEs make of the events received by then.
, received_earlier AS (
    SELECT * FROM status_events WHERE CAST(received_at AS TIMESTAMP) < TIMESTAMP '2026-05-01 00:00:00'
),
earlier_funnel AS (
    WITH status_events AS (SELECT * FROM received_earlier),
    {shared}
    SELECT * FROM lifecycle
),
earlier_fact AS (
    WITH status_events AS (SELECT * FROM received_earlier),
    {shared}
    SELECT * FROM fact
),
-- Each table is made anew for the applications with an event in the three days before
-- its own latest status time, or later.
latest AS (
    SELECT application_id, max(status_at) AS seen_at FROM stg_events
    WHERE application_id IS NOT NULL GROUP BY application_id
),
active_in_funnel AS (
    SELECT application_id FROM latest, (SELECT max(current_status_at) AS until FROM earlier_funnel)
    WHERE until IS NULL OR seen_at >= until - INTERVAL 3 DAY
),
active_in_fact AS (
    SELECT application_id FROM latest, (SELECT max(current_status_at) AS until FROM earlier_fact)
    WHERE until IS NULL OR seen_at >= until - INTERVAL 3 DAY
),
new_funnel AS (
    FROM earlier_funnel ANTI JOIN active_in_funnel USING (application_id)
    UNION ALL
    FROM lifecycle SEMI JOIN active_in_funnel USING (application_id)
),
-- The fact reads the funnel, so only applications active there have new times. All of
-- them are active in the fact too, whose latest status time is never the later one.
refreshed_fact AS (
    SELECT if(g.application_id IS NULL, 'kept', 'rebuilt') AS origin, f.*
    FROM (
        FROM earlier_fact ANTI JOIN active_in_funnel USING (application_id)
        UNION ALL
        FROM fact SEMI JOIN active_in_funnel USING (application_id)
    ) f LEFT JOIN active_in_fact g USING (application_id)
)
