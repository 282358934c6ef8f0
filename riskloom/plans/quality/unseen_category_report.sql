SELECT field, category, count(*) AS records, count(DISTINCT branch_id) AS branches,
    min(submitted_at)::DATE AS first_date
FROM category_values
WHERE category IS NOT NULL
GROUP BY field, category
HAVING count(target) = 0
