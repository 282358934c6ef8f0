SELECT feature, date_trunc('month', submitted_at)::DATE AS month_start, count(*) AS records,
    avg(contribution) AS mean_contribution, mean_contribution - max(base_mean) AS shift
FROM (
    SELECT *, avg(contribution) FILTER (target IS NOT NULL) OVER (PARTITION BY feature) AS base_mean
    FROM contributions
    JOIN application_facts USING (application_id)
    WHERE feature <> 'intercept')
WHERE submitted_at IS NOT NULL
GROUP BY feature, month_start
