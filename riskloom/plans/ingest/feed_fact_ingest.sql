SELECT * EXCLUDE (sent_at, received_at), target IS NULL AS invalid_record
FROM message_facts
