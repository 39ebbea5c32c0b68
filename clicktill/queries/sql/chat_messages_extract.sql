SELECT * EXCLUDE (received_at, recipient_id, phone) FROM {{received_messages}}
