SELECT message_id, conversation_id, psid, direction, body, sent_at,
       coalesce(received_at, created_at) AS created_at
FROM (
    FROM chat_messages
    UNION ALL BY NAME FROM {{received_messages}}
    UNION ALL BY NAME FROM {{raw_history_messages}} WHERE is_valid
)
QUALIFY row_number() OVER (
    PARTITION BY message_id
    ORDER BY received_at NULLS FIRST, payload_id, entry_pos NULLS LAST, event_pos,
             conversation_pos, message_pos) = 1
