SELECT CAST(d AS TIMESTAMP) AS day, row_count, rolling_avg, rolling_stddev
FROM (
    SELECT d, row_count,
           avg(row_count) OVER w AS rolling_avg,
           stddev_samp(row_count) OVER w AS rolling_stddev
    FROM (SELECT CAST(status_at AS DATE) AS d, count(*) AS row_count FROM stg_events WHERE status_at IS NOT NULL GROUP BY 1) s
    WINDOW w AS (ORDER BY d ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
) x
WHERE rolling_stddev IS NOT NULL AND rolling_stddev > 0 AND abs(row_count - rolling_avg) > 3 * rolling_stddev
