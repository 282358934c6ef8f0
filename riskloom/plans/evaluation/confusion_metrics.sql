SELECT run_id, model, holdout, records, tp, fp, tn, fn, accuracy, "precision", recall, f1,
    expected_profit
FROM holdout_results
