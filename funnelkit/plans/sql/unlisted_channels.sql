SELECT channel, count(*) AS n_records FROM stg_apps
WHERE channel IS NOT NULL AND channel NOT IN ('web', 'mobile', 'branch', 'partner') GROUP BY 1
