-- The tuned model with the highest merit on each holdout of each run.
SELECT *
FROM holdout_results
WHERE is_tuned
QUALIFY row_number() OVER (PARTITION BY run_id, holdout ORDER BY merit DESC, model) = 1
