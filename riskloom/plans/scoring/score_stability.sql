WITH scored AS (
    SELECT date_trunc('month', submitted_at)::DATE AS month_start, target, probability, prediction,
        len([n FOR n IN range(1, 10) IF n / 10 <= probability]) AS own_band,
        unnest(range(10)) AS band
    FROM application_facts
    JOIN logistic_decisions USING (application_id)),
base AS (
    SELECT band, greatest(avg((own_band = band)::INT), 0.0001) AS q
    FROM scored
    WHERE target IS NOT NULL
    GROUP BY band),
months AS (
    SELECT month_start, band, greatest(avg((own_band = band)::INT), 0.0001) AS p,
        count(*) AS records, avg(probability) AS mean_probability, avg(prediction) AS approval_rate
    FROM scored
    WHERE month_start IS NOT NULL
    GROUP BY month_start, band)
SELECT month_start, records, avg(mean_probability) AS mean_probability,
    avg(approval_rate) AS approval_rate, sum((p - q) * ln(p / q)) AS psi
FROM months
JOIN base USING (band)
GROUP BY month_start, records
