SELECT application_id, (row_number() OVER in_order)::INT AS version_no, message_id, valid_from,
    lead(valid_from) OVER in_order AS valid_to, lead(1) OVER in_order IS NULL AS is_current,
    [if(i = 1, 'branch_id', 'a' || (i - 1)) FOR i IN range(1, 18)
        IF earlier IS NOT NULL AND earlier[i] IS DISTINCT FROM state[i]] AS changed_fields,
    target
FROM (
    SELECT *, lag(state) OVER by_time AS earlier, row_number() OVER by_time AS state_no
    FROM (
        SELECT application_id, message_id, valid_from, target,
            [branch_id::TEXT, a1, (a2 + 0)::TEXT, (a3 + 0)::TEXT, a4, a5, a6, a7, (a8 + 0)::TEXT,
                a9, a10, (a11 + 0)::TEXT, a12, a13, (a14 + 0)::TEXT, (a15 + 0)::TEXT, a16] AS state
        FROM (
            SELECT *, submitted_at AS valid_from FROM application_facts
            UNION ALL BY NAME
            SELECT *, sent_at AS valid_from FROM message_facts))
    WINDOW by_time AS (
        PARTITION BY application_id
        ORDER BY message_id IS NOT NULL, valid_from NULLS FIRST, message_id))
WHERE earlier IS DISTINCT FROM state
WINDOW in_order AS (PARTITION BY application_id ORDER BY state_no)
