SELECT run_id, model,
    unnest(['expected_profit', 'precision', 'recall', 'f1', 'tp', 'fp', 'tn', 'fn']) AS metric,
    unnest([expected_profit, "precision", recall, f1, tp, fp, tn, fn]) AS value
FROM holdout_winners
WHERE holdout = 'test'
