-- with _refresh
, conversion AS (
    SELECT count(*) AS submitted, count(underwriting_started_at) AS reached_underwriting,
           count(first_decisioned_at) AS reached_decision, count(*) FILTER (is_funded) AS funded
    FROM refreshed_fact
),
metrics AS (
    SELECT 'funnel_conversion' AS report, NULL AS segment, unnest([
        {'metric': 'submitted', 'value': submitted::DOUBLE},
        {'metric': 'reached_underwriting', 'value': reached_underwriting},
        {'metric': 'pct_to_underwriting', 'value': round(100.0 * reached_underwriting / nullif(submitted, 0), 1)},
        {'metric': 'reached_decision', 'value': reached_decision},
        {'metric': 'pct_underwriting_to_decision', 'value': round(100.0 * reached_decision / nullif(reached_underwriting, 0), 1)},
        {'metric': 'funded', 'value': funded},
        {'metric': 'pct_decision_to_funded', 'value': round(100.0 * funded / nullif(reached_decision, 0), 1)},
        {'metric': 'pct_overall_conversion', 'value': round(100.0 * funded / nullif(submitted, 0), 1)}
    ]) AS m
    FROM conversion
    UNION ALL
    SELECT 'cycle_time_by_channel', channel, unnest([
        {'metric': 'funded_applications', 'value': count(*)::DOUBLE},
        {'metric': 'avg_hours_submitted_to_funded', 'value': round(avg(hours_submitted_to_funded), 1)},
        {'metric': 'median_hours_submitted_to_funded', 'value': round(median(hours_submitted_to_funded), 1)},
        {'metric': 'avg_hours_underwriting_to_decision', 'value': round(avg(hours_underwriting_to_decision), 1)}
    ])
    FROM refreshed_fact WHERE is_funded GROUP BY channel
    UNION ALL
    SELECT 'decline_reasons', final_decline_reason_code, unnest([
        {'metric': 'declined_applications', 'value': n::DOUBLE},
        {'metric': 'pct_of_declines', 'value': round(100.0 * n / sum(n) OVER (), 1)}
    ])
    FROM (SELECT final_decline_reason_code, count(*) AS n FROM refreshed_fact WHERE is_declined GROUP BY ALL)
    UNION ALL
    SELECT 'in_flight', current_status, {'metric': 'applications', 'value': count(*)::DOUBLE}
    FROM refreshed_fact WHERE NOT is_terminal GROUP BY current_status
)
SELECT report, segment, m.metric AS metric, m.value AS value FROM metrics
