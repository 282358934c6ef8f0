SELECT run_id, model, decile, count(*) AS records, sum(target)::BIGINT AS positives,
    min(probability) AS min_probability, max(probability) AS max_probability,
    avg(target) / nullif(all_positives / (all_positives + all_negatives), 0) AS lift,
    sum(sum(target)) OVER (PARTITION BY run_id, model ORDER BY decile) / nullif(all_positives, 0)
        AS cumulative_gain
FROM (
    SELECT *, (1 + 10 * higher_rows // (all_positives + all_negatives))::INT AS decile
    FROM ranked_test_scores)
GROUP BY run_id, model, decile, all_positives, all_negatives
