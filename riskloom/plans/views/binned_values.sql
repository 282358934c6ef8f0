-- One row per application and input field, with its bin: the category, or for a number how many of
-- the labelled rows' nine decile edges lie below it.
WITH sorted AS (
    SELECT field, list(value ORDER BY value) AS base_values, count(*) AS n
    FROM number_values
    WHERE target IS NOT NULL AND value IS NOT NULL
    GROUP BY field),
deciles AS (
    SELECT field, [base_values[(j * n + 9) // 10] FOR j IN range(1, 10)] AS edges FROM sorted)
SELECT field, target, date_trunc('month', submitted_at)::DATE AS month_start, bin, upper_edge
FROM (
    SELECT field, target, submitted_at, below::TEXT AS bin, edges[below + 1] AS upper_edge
    FROM (
        SELECT *, if(value IS NULL, NULL, len([e FOR e IN coalesce(edges, []) IF e < value])) AS below
        FROM number_values
        LEFT JOIN deciles USING (field))
    UNION ALL
    SELECT field, target, submitted_at, category, NULL FROM category_values)
