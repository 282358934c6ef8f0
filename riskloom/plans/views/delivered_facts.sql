-- One typed fact per whole line of each delivery that has all columns.
SELECT delivery_id, source_file,
    t[1] AS a1, n[2] AS a2, n[3] AS a3, t[4] AS a4, t[5] AS a5, t[6] AS a6, t[7] AS a7, n[8] AS a8,
    t[9] AS a9, t[10] AS a10, n[11] AS a11, t[12] AS a12, t[13] AS a13, n[14] AS a14, n[15] AS a15,
    t[16] AS a16, CASE a16 WHEN '+' THEN 1 WHEN '-' THEN 0 END AS target,
    (15 - list_count([a2, a3, a8, a11, a14, a15])
        - list_count([a1, a4, a5, a6, a7, a9, a10, a12, a13]))::INT AS row_missing_fields,
    target IS NULL AS invalid_record
FROM (
    SELECT *,
        [if(lower(v) IN ('', '?', 'na', 'nan', 'null'), NULL, v) FOR v IN raw] AS t,
        [CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END FOR v IN raw] AS n
    FROM (
        SELECT delivery_id, source_file,
            [trim(fields[list_position(header, 'A' || i)], ' ') FOR i IN range(1, 17)] AS raw
        FROM delivery_lines
        WHERE is_data AND len(lacking) = 0 AND len(fields) = len(header)))
