SELECT application_id, i[1] AS a1_idx, i[2] AS a4_idx, i[3] AS a5_idx, i[4] AS a6_idx,
    i[5] AS a7_idx, i[6] AS a9_idx, i[7] AS a10_idx, i[8] AS a12_idx, i[9] AS a13_idx
FROM (
    SELECT application_id, list(category_index ORDER BY field_no) AS i
    FROM indexed_values
    GROUP BY application_id)
