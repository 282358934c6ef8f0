SELECT application_id, * EXCLUDE (application_id, sent_at, received_at)
FROM latest_messages
UNION ALL BY NAME
SELECT * EXCLUDE (submitted_at)
FROM application_facts
ANTI JOIN application_feed USING (application_id)
