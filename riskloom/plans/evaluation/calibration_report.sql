SELECT run_id, model, len([n FOR n IN range(1, 10) IF n / 10 <= probability])::INT AS band,
    count(*) AS records, avg(probability) AS mean_probability, avg(target) AS observed_rate,
    avg((probability - target) ** 2) AS brier_score
FROM test_scores
GROUP BY ALL
