SELECT branch_id,
    count(*) FILTER (target = 1) AS approved_rows, count(*) FILTER (target = 0) AS rejected_rows,
    count(*) FILTER (target IS NULL) AS unlabelled_rows,
    avg(a15) FILTER (target = 1) AS avg_income_approved,
    avg(a15) FILTER (target = 0) AS avg_income_rejected,
    count(DISTINCT target) = 2 AS has_both_classes
FROM application_facts
GROUP BY branch_id
