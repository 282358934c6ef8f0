SELECT field, count(value) AS present_values,
    count(application_id) - count(value) AS missing_values,
    count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, median(value) AS median_value
FROM unnest(['a2', 'a3', 'a8', 'a11', 'a14', 'a15']) AS fields(field)
LEFT JOIN number_values USING (field)
GROUP BY field
UNION ALL BY NAME
SELECT field, count(category) AS present_values,
    count(application_id) - count(category) AS missing_values,
    count(DISTINCT category) AS distinct_values,
    first(category ORDER BY frequency DESC, category) AS mode_value
FROM unnest(['a1', 'a4', 'a5', 'a6', 'a7', 'a9', 'a10', 'a12', 'a13']) AS fields(field)
LEFT JOIN (
    SELECT *, count(category) OVER (PARTITION BY field, category) AS frequency
    FROM category_values) USING (field)
GROUP BY field
