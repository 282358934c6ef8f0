SELECT run_id,
    (SELECT count(*) FROM model_fits WHERE run_id = runs.run_id) AS fitted_models,
    model AS best_model, auc AS test_auc, expected_profit,
    count(*) FILTER (scaling_type = 'strong') AS strong_scaling_rows,
    count(*) FILTER (scaling_type = 'weak') AS weak_scaling_rows,
    min(cost_per_10k_rows_usd) FILTER (rows_processed > 0) AS best_cost_per_10k_rows_usd
FROM (
    SELECT run_id FROM score_log
    UNION SELECT run_id FROM model_fits
    UNION SELECT run_id FROM scaling_timings) AS runs
LEFT JOIN (SELECT * FROM holdout_winners WHERE holdout = 'test') USING (run_id)
LEFT JOIN costed_timings USING (run_id)
GROUP BY run_id, model, auc, expected_profit
