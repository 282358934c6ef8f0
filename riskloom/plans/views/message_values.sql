-- One row per distinct message and field: its trimmed text, and what that text stands for.
SELECT *,
    if(lower(raw) IN ('', '?', 'na', 'nan', 'null'), NULL, raw) AS text,
    CASE WHEN regexp_full_match(raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(raw AS DOUBLE)) THEN try_cast(raw AS DOUBLE) END AS number,
    CASE WHEN field_no IN (2, 3, 8, 11, 14, 15) THEN number IS NOT NULL
        WHEN field_no = 16 THEN coalesce(text IN ('+', '-'), false)
        ELSE text IS NOT NULL END AS is_valid
FROM (
    SELECT message_id, application_id, branch_id, sent_at, received_at,
        unnest(range(1, 17)) AS field_no,
        trim(unnest([a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, a11, a12, a13, a14, a15, a16]), ' ')
            AS raw
    FROM (SELECT DISTINCT * FROM application_feed))
