-- One row per application and category field.
SELECT application_id, branch_id, submitted_at, target,
    unnest(range(9)) AS field_no,
    unnest(['a1', 'a4', 'a5', 'a6', 'a7', 'a9', 'a10', 'a12', 'a13']) AS field,
    unnest([a1, a4, a5, a6, a7, a9, a10, a12, a13]) AS category
FROM application_facts
