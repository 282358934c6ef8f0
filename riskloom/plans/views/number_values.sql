-- One row per application and number field.
SELECT application_id, submitted_at, target,
    unnest(['a2', 'a3', 'a8', 'a11', 'a14', 'a15']) AS field,
    unnest([a2, a3, a8, a11, a14, a15]) AS value
FROM application_facts
