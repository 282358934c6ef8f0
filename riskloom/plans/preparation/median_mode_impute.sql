WITH medians AS (
    SELECT map(list(field), list(middle)) AS medians
    FROM (
        SELECT field, median(value) AS middle
        FROM number_values
        WHERE target IS NOT NULL
        GROUP BY field)),
modes AS (
    SELECT map(list(field), list(category)) AS modes
    FROM known_categories
    WHERE category_index = 0)
SELECT application_id,
    coalesce(a1, c['a1'], 'missing') AS a1, coalesce(a2, n['a2']) AS a2,
    coalesce(a3, n['a3']) AS a3, coalesce(a4, c['a4'], 'missing') AS a4,
    coalesce(a5, c['a5'], 'missing') AS a5, coalesce(a6, c['a6'], 'missing') AS a6,
    coalesce(a7, c['a7'], 'missing') AS a7, coalesce(a8, n['a8']) AS a8,
    coalesce(a9, c['a9'], 'missing') AS a9, coalesce(a10, c['a10'], 'missing') AS a10,
    coalesce(a11, n['a11']) AS a11, coalesce(a12, c['a12'], 'missing') AS a12,
    coalesce(a13, c['a13'], 'missing') AS a13, coalesce(a14, n['a14']) AS a14,
    coalesce(a15, n['a15']) AS a15
FROM (SELECT *, (SELECT * FROM medians) AS n, (SELECT * FROM modes) AS c FROM application_facts)
