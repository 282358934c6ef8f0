SELECT field, category,
    count(*) FILTER (target = 1) AS approved_rows, count(*) FILTER (target = 0) AS rejected_rows,
    avg(target) AS approval_rate,
    avg(target) / nullif((SELECT avg(target) FROM application_facts), 0) AS lift
FROM category_values
WHERE target IS NOT NULL
GROUP BY field, category
