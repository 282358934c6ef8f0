SELECT run_id, model, a13,
    sum(is_tp)::BIGINT AS tp, sum(is_fp)::BIGINT AS fp,
    sum(is_tn)::BIGINT AS tn, sum(is_fn)::BIGINT AS fn,
    (sum(target * mean_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
        AS auc,
    sum(profit) AS expected_profit,
    coalesce(sum(a3) FILTER (is_fp = 1 AND isfinite(a3)), 0) AS wrongly_approved_debt
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM test_scores
    WINDOW rising AS (PARTITION BY run_id, model, a13 ORDER BY probability))
GROUP BY run_id, model, a13
