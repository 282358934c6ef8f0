SELECT run_id, model, case_id, target, prediction, probability,
    if(isfinite(a15), a15, NULL) AS a15, if(isfinite(a3), a3, NULL) AS a3, a13
FROM test_scores
SEMI JOIN holdout_winners USING (run_id, model, holdout)
