WITH found AS (
    SELECT m.psid, phone FROM {{message_phone_extract}} JOIN chat_messages m USING (message_id)
    WHERE m.direction = 'in'
    QUALIFY row_number() OVER (PARTITION BY m.psid ORDER BY sent_at NULLS LAST, message_id) = 1
)
SELECT psid, coalesce(nullif(c.phone, ''), found.phone, c.phone) AS phone,
       coalesce(c.phone, '') = '' AND found.phone IS NOT NULL AS updated
FROM chat_customers c LEFT JOIN found USING (psid)
