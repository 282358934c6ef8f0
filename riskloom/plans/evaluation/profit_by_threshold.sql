SELECT run_id, model, threshold_pct,
    count(*) FILTER (probability >= threshold_pct / 100 AND target = 1) AS tp,
    count(*) FILTER (probability >= threshold_pct / 100 AND target = 0) AS fp,
    count(*) FILTER (probability < threshold_pct / 100 AND target = 0) AS tn,
    count(*) FILTER (probability < threshold_pct / 100 AND target = 1) AS fn,
    (tp + fp) / count(*) AS approval_rate,
    (3000 * tp - 5000 * fp - 1000 * fn)::DOUBLE AS expected_profit
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM test_scores)
GROUP BY run_id, model, threshold_pct
