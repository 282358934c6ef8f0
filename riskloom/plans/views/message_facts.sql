-- One typed fact per distinct message.
SELECT message_id, application_id, branch_id, sent_at, received_at,
    t[1] AS a1, n[2] AS a2, n[3] AS a3, t[4] AS a4, t[5] AS a5, t[6] AS a6, t[7] AS a7, n[8] AS a8,
    t[9] AS a9, t[10] AS a10, n[11] AS a11, t[12] AS a12, t[13] AS a13, n[14] AS a14, n[15] AS a15,
    t[16] AS a16, CASE t[16] WHEN '+' THEN 1 WHEN '-' THEN 0 END AS target, row_missing_fields
FROM (
    SELECT message_id, application_id, branch_id, sent_at, received_at,
        list(text ORDER BY field_no) AS t, list(number ORDER BY field_no) AS n,
        (count(*) FILTER (field_no < 16 AND NOT is_valid))::INT AS row_missing_fields
    FROM message_values
    GROUP BY ALL)
