-- The messages table once the history feed is merged.
FROM chat_messages
UNION ALL BY NAME
SELECT message_id, conversation_id, psid, direction, body, sent_at, received_at AS created_at
FROM {{first_history_copies}} ANTI JOIN chat_messages USING (message_id)
