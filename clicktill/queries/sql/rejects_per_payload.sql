-- How many items of each payload are quarantined.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM (SELECT 'chat_payloads' AS feed, * FROM chat_payloads
          UNION ALL BY NAME SELECT 'crm_payloads' AS feed, * FROM crm_payloads)
), tallies AS (
    SELECT feed, payload_id, received_at, 1 AS items
    FROM bodies WHERE feed = 'chat_payloads' AND json_type(body) IS DISTINCT FROM 'OBJECT'
    UNION ALL SELECT 'chat_payloads', payload_id, received_at, 1
    FROM {{chat_events_flatten}} WHERE psid IS NULL OR page_id IS NULL
    UNION ALL SELECT feed, payload_id, received_at,
                     if(route = 'orders' AND json_type(body) = 'ARRAY', json_array_length(body), 1)
    FROM bodies WHERE route IN ('orders', 'link')
    UNION ALL SELECT 'crm_payloads', payload_id, received_at, -1 FROM {{order_feed_normalize}}
    UNION ALL SELECT 'crm_payloads', payload_id, received_at, -1 FROM {{link_feed_normalize}}
    UNION ALL SELECT 'insight_pages', payload_id, received_at, len(data) FROM insight_pages
    UNION ALL SELECT 'insight_pages', payload_id, received_at, -1 FROM {{insight_records}}
    UNION ALL SELECT 'history_pages', payload_id, received_at, 1
    FROM {{raw_conversations}} WHERE conversation_id IS NULL
    UNION ALL SELECT 'history_pages', payload_id, received_at, 1
    FROM {{raw_history_messages}} WHERE NOT is_valid
)
SELECT feed, payload_id, received_at, sum(items)::BIGINT AS rejected
FROM tallies
GROUP BY ALL
HAVING rejected > 0
