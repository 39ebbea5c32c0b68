-- The first copy of each history message to arrive.
SELECT * FROM {{raw_history_messages}} WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY received_at, payload_id, conversation_pos, message_pos) = 1
