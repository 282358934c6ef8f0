WITH filled AS (
    SELECT application_id,
        coalesce(COLUMNS('^(a2|a3|a8|a11|a14|a15|.*_proxy|.*_flag)$'),
            avg(COLUMNS('^(a2|a3|a8|a11|a14|a15|.*_proxy|.*_flag)$'))
                FILTER (target IS NOT NULL) OVER (), 0) AS "\1"
    FROM application_features),
blocks AS (
    SELECT application_id, (10 + sum(known + 1))::INT AS vector_size,
        list(position::INT ORDER BY field_no) AS hot_positions
    FROM (
        SELECT *,
            10 + sum(known + 1) OVER (PARTITION BY application_id ORDER BY field_no) - (known + 1)
                + category_index AS position
        FROM indexed_values)
    GROUP BY application_id)
SELECT application_id, vector_size,
    [a2, a3, a8, a11, a14, a15, debt_income_ratio_proxy, income_stability_proxy,
        has_credit_history_flag, high_credit_limit_flag] AS numbers,
    hot_positions
FROM filled
JOIN blocks USING (application_id)
