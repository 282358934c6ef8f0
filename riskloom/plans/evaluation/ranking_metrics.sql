SELECT run_id, model, all_positives AS positives, all_negatives AS negatives,
    max(abs(tp / nullif(all_positives, 0) - fp / nullif(all_negatives, 0))) AS ks,
    avg(tp / (tp + fp)) FILTER (target = 1) AS average_precision
FROM ranked_test_scores
GROUP BY ALL
