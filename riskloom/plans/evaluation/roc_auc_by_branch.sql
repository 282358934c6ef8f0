SELECT model, branch_id,
    count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    (sum(target * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM test_scores
    WINDOW rising AS (PARTITION BY model, branch_id ORDER BY probability))
GROUP BY model, branch_id
