SELECT branch_id, count(*) AS decided_rows,
    count(*) FILTER (target > prediction) AS approved_against_model,
    count(*) FILTER (target < prediction) AS rejected_against_model,
    (approved_against_model + rejected_against_model) / decided_rows AS override_rate,
    avg(target) - avg(probability) AS excess_approval_rate,
    sqrt(sum(probability * (1 - probability))) / decided_rows AS standard_error
FROM application_facts
JOIN logistic_decisions USING (application_id)
WHERE target IS NOT NULL
GROUP BY branch_id
