WITH events AS {{raw_chat_events}}
SELECT payload_id, entry_pos, event_pos, 'referral' AS kind, psid, referral->>'ad_id' AS ad_id,
       referral->>'ref' AS ref, referral->>'source' AS source, NULL::VARCHAR AS text
FROM events WHERE referral IS NOT NULL
UNION ALL
SELECT payload_id, entry_pos, event_pos, 'message', psid, NULL, NULL, NULL, message->>'text'
FROM events WHERE (message->'text')::VARCHAR NOT IN {{empty_json}}
