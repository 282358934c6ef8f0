WITH verdicts AS (SELECT DISTINCT run_id, model, case_id, prediction, profit FROM test_scores)
SELECT run_id, a.model AS model_a, b.model AS model_b, count(*) AS cases,
    count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_approve,
    count(*) FILTER (a.prediction = 1 AND b.prediction = 0) AS only_a_approves,
    count(*) FILTER (a.prediction = 0 AND b.prediction = 1) AS only_b_approves,
    count(*) FILTER (a.prediction = 0 AND b.prediction = 0) AS neither_approves,
    sum(b.profit) - sum(a.profit) AS profit_gain
FROM verdicts AS a
JOIN verdicts AS b USING (run_id, case_id)
WHERE a.model < b.model
GROUP BY ALL
