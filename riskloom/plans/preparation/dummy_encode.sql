WITH filled AS (
    SELECT v.* REPLACE (coalesce(v.category, k.category, 'missing') AS category)
    FROM category_values AS v
    LEFT JOIN known_categories AS k ON k.field = v.field AND k.category_index = 0),
dummies AS (
    SELECT DISTINCT field, category, field || '_' || category AS name
    FROM filled
    WHERE target IS NOT NULL)
SELECT application_id, (SELECT count(*) FROM dummies)::INT AS dummy_count,
    coalesce(list(name ORDER BY field_no) FILTER (name IS NOT NULL), []) AS active_dummies
FROM filled
LEFT JOIN dummies USING (field, category)
GROUP BY application_id
