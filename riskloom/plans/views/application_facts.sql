-- Applications with non-finite numbers as null, their target and their number of gaps.
SELECT *,
    CASE a16 WHEN '+' THEN 1 WHEN '-' THEN 0 END AS target,
    (15 - list_count([a2, a3, a8, a11, a14, a15])
        - list_count([a1, a4, a5, a6, a7, a9, a10, a12, a13]))::INT AS row_missing_fields
FROM (
    SELECT * REPLACE (
        if(isfinite(a2), a2, NULL) AS a2, if(isfinite(a3), a3, NULL) AS a3,
        if(isfinite(a8), a8, NULL) AS a8, if(isfinite(a11), a11, NULL) AS a11,
        if(isfinite(a14), a14, NULL) AS a14, if(isfinite(a15), a15, NULL) AS a15)
    FROM applications)
