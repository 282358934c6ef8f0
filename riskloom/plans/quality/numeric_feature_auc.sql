SELECT field,
    count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    (sum(target * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM unnest(['a2', 'a3', 'a8', 'a11', 'a14', 'a15']) AS fields(field)
LEFT JOIN (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM number_values
    WHERE target IS NOT NULL AND value IS NOT NULL
    WINDOW rising AS (PARTITION BY field ORDER BY value)) USING (field)
GROUP BY field
