SELECT unnest(['strong', 'weak', 'weak', 'weak', 'weak']) AS scaling_type,
    unnest([200, 120, 240, 480, 960]) AS copies,
    target, copies * records AS rows_processed, avg_income_proxy
FROM (
    SELECT target, count(*) AS records, avg(a15) AS avg_income_proxy
    FROM application_facts
    GROUP BY target)
