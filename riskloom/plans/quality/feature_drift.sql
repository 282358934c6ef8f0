WITH base AS (
    SELECT field, bin,
        greatest(count(target) / sum(count(target)) OVER (PARTITION BY field), 0.0001) AS q
    FROM binned_values
    GROUP BY field, bin
    QUALIFY sum(count(target)) OVER (PARTITION BY field) > 0),
months AS (
    SELECT field, month_start, count(*) AS records
    FROM binned_values
    WHERE month_start IS NOT NULL
    GROUP BY ALL),
cells AS (SELECT field, month_start, bin, count(*) AS n FROM binned_values GROUP BY ALL)
SELECT field, month_start, records, sum((p - q) * ln(p / q)) AS psi
FROM (
    SELECT months.*, q, greatest(coalesce(n, 0) / records, 0.0001) AS p
    FROM months
    JOIN base USING (field)
    LEFT JOIN cells ON cells.field = months.field AND cells.month_start = months.month_start
        AND cells.bin IS NOT DISTINCT FROM base.bin)
GROUP BY ALL
