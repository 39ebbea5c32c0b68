FROM chat_customers
UNION ALL BY NAME
SELECT customer.id AS psid, platform, page_id, customer.name, received_at AS created_at
FROM {{raw_conversations}}
WHERE conversation_id IS NOT NULL AND customer.id <> ''
  AND customer.id NOT IN (SELECT psid FROM chat_customers)
QUALIFY row_number() OVER (
    PARTITION BY customer.id ORDER BY received_at, payload_id, conversation_pos) = 1
