-- Each application's probability and decision under the saved logistic model.
SELECT application_id, 1 / (1 + exp(-sum(contribution))) AS probability,
    (probability >= 0.5)::INT AS prediction
FROM contributions
GROUP BY application_id
