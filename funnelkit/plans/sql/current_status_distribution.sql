SELECT current_status, furthest_stage_reached,
       count(*) AS applications,
       count(*) FILTER (WHERE is_terminal) AS terminal,
       count(*) FILTER (WHERE is_stale) AS stale
FROM fact
GROUP BY 1, 2
