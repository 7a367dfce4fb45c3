SELECT path, count(*) AS applications,
       round(100.0::DOUBLE * count(*) / sum(count(*)) OVER (), 1) AS pct_of_applications,
       median(epoch_us(until) - epoch_us(since)) / 3.6e9 AS median_hours
FROM (
    SELECT application_id, string_agg(status, ' > ' ORDER BY entry) AS path,
           min(entry.status_at) AS since, max(entry.status_at) AS until
    FROM (
        SELECT application_id, status, min({'status_at': status_at, 'event_id': event_id}) AS entry
        FROM stg_events
        WHERE application_id IS NOT NULL AND status <> '' AND status_at IS NOT NULL
        GROUP BY application_id, status
    )
    GROUP BY application_id
)
GROUP BY path
