SELECT sweep_id, count(*) AS timings,
    min(resource_level) AS lowest_level, max(resource_level) AS highest_level,
    regr_intercept(elapsed_seconds, 1 / resource_level) AS serial_seconds,
    regr_slope(elapsed_seconds, 1 / resource_level) AS parallel_core_seconds
FROM scaling_timings
WHERE scaling_type = 'strong' AND resource_level > 0
    AND isfinite(elapsed_seconds) AND elapsed_seconds > 0
GROUP BY sweep_id
HAVING count(DISTINCT resource_level) > 1
