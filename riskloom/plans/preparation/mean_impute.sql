SELECT application_id,
    coalesce(COLUMNS('^(a2|a3|a8|a11|a14|a15|.*_proxy|.*_flag)$'),
        avg(COLUMNS('^(a2|a3|a8|a11|a14|a15|.*_proxy|.*_flag)$'))
            FILTER (target IS NOT NULL) OVER ()) AS "\1_imp"
FROM application_features
