-- Logged scores with a known outcome and a real probability, and their confusion cell at 0.5.
SELECT *,
    (probability >= 0.5)::INT AS prediction,
    prediction * target AS is_tp, prediction * (1 - target) AS is_fp,
    (1 - prediction) * (1 - target) AS is_tn, (1 - prediction) * target AS is_fn,
    (3000 * is_tp - 5000 * is_fp - 1000 * is_fn)::DOUBLE AS profit
FROM score_log
WHERE target IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
