SELECT e.event_id, e.application_id, a.product_type, a.channel, e.status, e.status_at,
       e.decision_outcome, e.decline_reason_code, e.event_source,
       row_number() OVER (PARTITION BY e.application_id
                          ORDER BY e.status_at ASC NULLS LAST, e.event_id, a.product_type ASC NULLS FIRST,
                                   a.channel ASC NULLS FIRST) AS event_sequence_number
FROM stg_events e LEFT JOIN stg_apps a ON a.application_id = e.application_id
