SELECT psid, min(sent_at) AS first_inbound_at,
       first(page_id ORDER BY sent_at, message_id) AS page_id,
       first(platform ORDER BY sent_at, message_id) AS platform, count(*) AS inbound_messages,
       first(phone ORDER BY received_at, payload_id, entry_pos, event_pos)
           FILTER (phone IS NOT NULL) AS phone
FROM {{first_deliveries}}
ANTI JOIN chat_messages USING (message_id)
ANTI JOIN (FROM chat_messages WHERE direction = 'in') USING (psid)
WHERE direction = 'in'
GROUP BY psid
