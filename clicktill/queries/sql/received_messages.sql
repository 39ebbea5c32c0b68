-- Every delivery of a live message that can be stored, with the phone typed in it.
SELECT payload_id, entry_pos, event_pos,
       CASE WHEN (message->'mid')::VARCHAR NOT IN {{empty_json}} THEN message->>'mid'
            ELSE 'nomid_' || psid || '_' || (epoch_us(event_at) // 1000000)
       END AS message_id,
       psid, page_id, platform,
       if((message->'is_echo')::VARCHAR NOT IN {{empty_json}}, 'out', 'in') AS direction,
       message->>'text' AS body, event_at AS sent_at, received_at, recipient_id,
       list_filter(
           list_transform(
               regexp_extract_all(message->>'text', '(?:\+?84|0)[0-9\t-\r\x{85}\pZ.\-]{8,13}[0-9]'),
               lambda typed: regexp_replace(regexp_replace(typed, '[^0-9]', '', 'g'), '^84', '0')),
           lambda digits: regexp_full_match(digits, '0[35789][0-9]{8}'))[1] AS phone
FROM {{raw_chat_events}}
WHERE psid IS NOT NULL AND page_id IS NOT NULL AND len(json_keys(message)) > 0
