-- Load tests with impossible times as null, and their cost.
SELECT *,
    resource_level * elapsed_seconds / 3600 * 0.20 AS estimated_cost_usd,
    estimated_cost_usd / nullif(rows_processed / 10000, 0) AS cost_per_10k_rows_usd
FROM (
    SELECT * REPLACE (
        if(isfinite(elapsed_seconds) AND elapsed_seconds >= 0, elapsed_seconds, NULL)
            AS elapsed_seconds)
    FROM scaling_timings)
