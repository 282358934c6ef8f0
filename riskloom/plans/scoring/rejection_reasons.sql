SELECT application_id,
    (row_number() OVER (PARTITION BY application_id ORDER BY shortfall DESC, feature))::INT
        AS reason_rank,
    feature, shortfall
FROM (
    SELECT *, avg(contribution) OVER (PARTITION BY feature) - contribution AS shortfall
    FROM contributions
    WHERE feature <> 'intercept')
JOIN logistic_decisions USING (application_id)
WHERE prediction = 0 AND shortfall > 0.000001
QUALIFY reason_rank <= 3
