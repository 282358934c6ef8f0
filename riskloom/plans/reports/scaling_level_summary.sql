SELECT scaling_type, resource_level, count(*) AS timings, count(*) FILTER (good) AS good_timings,
    median(rows_processed / elapsed_seconds) FILTER (good) AS median_rows_per_second,
    median(cost_per_10k_rows_usd) FILTER (good) AS median_cost_per_10k_rows_usd,
    min(cost_per_10k_rows_usd) FILTER (good) AS best_cost_per_10k_rows_usd
FROM (SELECT *, elapsed_seconds > 0 AND rows_processed > 0 AS good FROM costed_timings)
GROUP BY ALL
