WITH found AS (
    SELECT m.conversation_id, c.psid, c.page_id, c.platform
    FROM chat_messages m JOIN chat_customers c USING (psid)
    WHERE m.direction = 'in' AND m.conversation_id IS NOT NULL
      AND m.conversation_id NOT IN (SELECT conversation_id FROM chat_threads)
    QUALIFY row_number() OVER (
        PARTITION BY m.conversation_id ORDER BY m.sent_at NULLS LAST, m.message_id) = 1
), spans AS (
    SELECT conversation_id, min(sent_at) AS earliest, max(sent_at) AS latest, count(*) AS messages
    FROM chat_messages GROUP BY conversation_id
), openers AS (
    SELECT psid, conversation_id FROM chat_messages WHERE direction = 'in'
    QUALIFY row_number() OVER (PARTITION BY psid ORDER BY sent_at NULLS LAST, message_id) = 1
)
SELECT t.conversation_id, t.psid, t.page_id, t.platform,
       least(t.first_message_at, earliest) AS first_message_at,
       greatest(t.last_message_at, latest) AS last_message_at,
       greatest(coalesce(t.message_count, 0), coalesce(messages, 0))::INT AS message_count,
       o.psid IS NOT NULL AS is_new_contact
FROM (SELECT * FROM chat_threads UNION ALL BY NAME SELECT * FROM found) t
LEFT JOIN spans s ON s.conversation_id = t.conversation_id
LEFT JOIN openers o ON o.conversation_id = t.conversation_id AND o.psid = t.psid
