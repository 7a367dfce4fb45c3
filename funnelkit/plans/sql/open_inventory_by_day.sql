SELECT d.day,
       (SELECT count(*) FROM (
            SELECT submitted_at,
                   least(funded_at, withdrawn_at, expired_at, CASE WHEN is_declined THEN final_decision_at END) AS closed_at
            FROM fact WHERE submitted_at IS NOT NULL) x
        WHERE x.submitted_at < d.day + INTERVAL 1 DAY
          AND (x.closed_at IS NULL OR x.closed_at >= d.day + INTERVAL 1 DAY)) AS open_applications,
       (SELECT count(*) FROM fact WHERE CAST(submitted_at AS DATE) = d.day) AS opened,
       (SELECT count(*) FROM fact
        WHERE submitted_at IS NOT NULL
          AND CAST(least(funded_at, withdrawn_at, expired_at, CASE WHEN is_declined THEN final_decision_at END) AS DATE) = d.day) AS closed
FROM (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-07-15', INTERVAL 1 DAY)) d
