-- The first copy of each live message to arrive.
SELECT * FROM {{received_messages}}
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY received_at, payload_id, entry_pos, event_pos) = 1
