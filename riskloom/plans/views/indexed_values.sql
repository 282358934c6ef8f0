-- Each application's category indexes; null and unseen categories take the spare one.
SELECT application_id, field_no, field, known, coalesce(category_index, known) AS category_index
FROM (
    SELECT *, (SELECT count(*) FROM known_categories AS k WHERE k.field = v.field)::INT AS known
    FROM category_values AS v)
LEFT JOIN known_categories USING (field, category)
