-- The fact of each application's latest message.
SELECT *
FROM message_facts
QUALIFY row_number() OVER (
    PARTITION BY application_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
