WITH measured AS (
    SELECT run_id, model,
        max(auc) FILTER (holdout = 'validation') AS validation_metric,
        max(auc) FILTER (holdout = 'test') AS test_metric,
        max(accuracy) FILTER (holdout = 'validation') AS validation_accuracy,
        max(accuracy) FILTER (holdout = 'test') AS test_accuracy
    FROM holdout_results
    GROUP BY ALL),
fits AS (
    SELECT run_id, model,
        last(if(isfinite(training_seconds), training_seconds, NULL) ORDER BY fit_id)
            AS training_seconds
    FROM model_fits
    GROUP BY ALL)
SELECT *
FROM (SELECT run_id, model FROM score_log UNION SELECT run_id, model FROM model_fits)
LEFT JOIN measured USING (run_id, model)
LEFT JOIN fits USING (run_id, model)
