WITH counted AS (
    SELECT field, bin, upper_edge,
        count(*) FILTER (target = 1) AS approved_rows, count(*) FILTER (target = 0) AS rejected_rows
    FROM binned_values
    WHERE target IS NOT NULL
    GROUP BY ALL)
SELECT * EXCLUDE (p, q), ln(p / q) AS weight_of_evidence, (p - q) * ln(p / q) AS information_value
FROM (
    SELECT *,
        greatest(approved_rows, 0.5) / nullif(sum(approved_rows) OVER whole, 0) AS p,
        greatest(rejected_rows, 0.5) / nullif(sum(rejected_rows) OVER whole, 0) AS q
    FROM counted
    WINDOW whole AS (PARTITION BY field))
