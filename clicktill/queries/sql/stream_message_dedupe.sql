SELECT message_id, psid, direction, body, sent_at, received_at FROM {{first_deliveries}}
