SELECT best.run_id, best.model AS best_model, best.merit AS selection_metric,
    choice.model AS validation_choice, tested.merit AS validation_choice_test_metric
FROM holdout_winners AS best
LEFT JOIN holdout_winners AS choice ON choice.run_id = best.run_id AND choice.holdout = 'validation'
LEFT JOIN holdout_results AS tested
    ON tested.run_id = best.run_id AND tested.model = choice.model AND tested.holdout = 'test'
WHERE best.holdout = 'test'
