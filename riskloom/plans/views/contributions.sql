-- What each feature, and the intercept, adds to each application's logistic margin.
SELECT application_id, feature,
    coalesce(sum(weight * coalesce(value, if(isfinite(fill_value), fill_value, 0))), 0)
        AS contribution
FROM (
    SELECT application_id,
        unnest(['intercept', 'a2', 'a3', 'a8', 'a11', 'a14', 'a15', 'debt_income_ratio_proxy',
            'income_stability_proxy', 'has_credit_history_flag', 'high_credit_limit_flag'])
            AS feature,
        unnest([1, a2, a3, a8, a11, a14, a15, debt_income_ratio_proxy, income_stability_proxy,
            has_credit_history_flag, high_credit_limit_flag]) AS value
    FROM application_features)
LEFT JOIN model_terms USING (feature)
GROUP BY ALL
UNION ALL
SELECT application_id, field, coalesce(sum(weight), 0)
FROM category_values AS v
LEFT JOIN model_terms AS t ON t.feature = v.field AND t.category = v.category
GROUP BY ALL
