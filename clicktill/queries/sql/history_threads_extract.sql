WITH spans AS (
    SELECT payload_id, conversation_pos, min(sent_at) AS first_message_at,
           max(sent_at) AS last_message_at
    FROM {{raw_history_messages}} GROUP BY ALL
)
SELECT payload_id, conversation_pos, conversation_id, customer.id AS psid, page_id, platform,
       first_message_at, last_message_at, message_count, received_at
FROM {{raw_conversations}} LEFT JOIN spans USING (payload_id, conversation_pos)
WHERE conversation_id IS NOT NULL
