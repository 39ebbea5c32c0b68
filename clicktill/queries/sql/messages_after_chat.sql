-- The messages table once the chat feed is merged.
FROM chat_messages
UNION ALL BY NAME
SELECT message_id, psid, direction, body, sent_at, received_at AS created_at
FROM {{first_deliveries}} ANTI JOIN chat_messages USING (message_id)
