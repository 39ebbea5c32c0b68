SELECT message_id, psid, coalesce(m.conversation_id, p.conversation_id) AS conversation_id,
       m.conversation_id IS NULL AND p.conversation_id IS NOT NULL AS filled
FROM chat_messages m LEFT JOIN {{pending_contacts_resolve}} p USING (psid)
