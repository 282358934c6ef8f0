WITH base_times AS (
    SELECT sweep_id, first(elapsed_seconds ORDER BY resource_level, timing_id) AS base_seconds
    FROM costed_timings
    WHERE scaling_type = 'strong' AND elapsed_seconds IS NOT NULL
    GROUP BY sweep_id)
SELECT timing_id, sweep_id, scaling_type, resource_level, rows_processed, elapsed_seconds,
    CASE WHEN elapsed_seconds IS NULL THEN NULL
        WHEN scaling_type = 'weak' THEN rows_processed / greatest(elapsed_seconds, 0.000001)
        WHEN scaling_type = 'strong' THEN base_seconds / nullif(elapsed_seconds, 0)
    END AS throughput_or_speedup,
    estimated_cost_usd, cost_per_10k_rows_usd
FROM costed_timings
LEFT JOIN base_times USING (sweep_id)
