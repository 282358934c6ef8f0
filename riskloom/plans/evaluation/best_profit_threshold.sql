WITH candidates AS (
    SELECT run_id, model, probability AS threshold,
        (4000 * sum(target) OVER falling - 5000 * sum(1 - target) OVER falling
            - 1000 * sum(target) OVER (PARTITION BY run_id, model))::DOUBLE AS validation_profit
    FROM usable_scores
    WHERE holdout = 'validation'
    WINDOW falling AS (PARTITION BY run_id, model ORDER BY probability DESC)),
chosen AS (
    SELECT *
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model ORDER BY validation_profit DESC, threshold DESC) = 1)
SELECT run_id, model, threshold, validation_profit,
    coalesce(sum(if(probability >= threshold, 8000 * target - 5000, -1000 * target)), 0)::DOUBLE
        AS test_profit,
    coalesce(sum(profit), 0) AS default_test_profit
FROM chosen
LEFT JOIN test_scores USING (run_id, model)
GROUP BY ALL
