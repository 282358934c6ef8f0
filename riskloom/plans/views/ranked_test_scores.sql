-- Test scores with the class counts of their model: in all, and at or above their probability.
SELECT *,
    rank() OVER falling - 1 AS higher_rows,
    (sum(target) OVER falling)::BIGINT AS tp, (sum(1 - target) OVER falling)::BIGINT AS fp,
    (sum(target) OVER whole)::BIGINT AS all_positives,
    (sum(1 - target) OVER whole)::BIGINT AS all_negatives
FROM test_scores
WINDOW whole AS (PARTITION BY run_id, model),
    falling AS (PARTITION BY run_id, model ORDER BY probability DESC)
