SELECT branch_id, count(*) AS pending_rows, min(submitted_at)::DATE AS waiting_since,
    count(*) FILTER (prediction = 1) AS model_approvals,
    sum(probability) AS expected_approvals,
    coalesce(sum(probability * a14), 0) AS expected_credit_limit,
    coalesce(sum(probability * a3), 0) AS expected_debt
FROM application_facts
JOIN logistic_decisions USING (application_id)
WHERE target IS NULL
GROUP BY branch_id
