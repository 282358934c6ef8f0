-- The categories of labelled applications, indexed by falling count.
SELECT field, category, count(*) AS records,
    (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, category) - 1)::INT
        AS category_index
FROM category_values
WHERE target IS NOT NULL AND category IS NOT NULL
GROUP BY field, category
