SELECT message_id, psid, direction,
       list_filter(
           list_transform(
               regexp_extract_all(body, '(?:\+?84|0)[0-9\t-\r\x{85}\pZ.\-]{8,13}[0-9]'),
               lambda typed: regexp_replace(regexp_replace(typed, '[^0-9]', '', 'g'), '^84', '0')),
           lambda digits: regexp_full_match(digits, '0[35789][0-9]{8}'))[1] AS phone
FROM chat_messages
WHERE phone IS NOT NULL
