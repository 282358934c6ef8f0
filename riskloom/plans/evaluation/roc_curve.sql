SELECT DISTINCT run_id, model, probability AS threshold, tp, fp,
    tp / nullif(all_positives, 0) AS true_positive_rate,
    fp / nullif(all_negatives, 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM ranked_test_scores
