-- Each model's figures on each holdout of each run. AUC follows from the positives' mean ranks.
SELECT run_id, model, holdout, count(*) AS records,
    model IN ('logistic_regression', 'random_forest', 'gbt_classifier') AS is_tuned,
    sum(is_tp)::BIGINT AS tp, sum(is_fp)::BIGINT AS fp,
    sum(is_tn)::BIGINT AS tn, sum(is_fn)::BIGINT AS fn,
    (tp + tn) / records AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    sum(profit) AS expected_profit,
    (sum(target * mean_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
        AS auc,
    coalesce(auc, accuracy) AS merit
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM usable_scores
    WINDOW rising AS (PARTITION BY run_id, model, holdout ORDER BY probability))
GROUP BY run_id, model, holdout
