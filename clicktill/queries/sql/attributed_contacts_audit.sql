WITH openers AS (
    SELECT psid, body[:50] AS first_message FROM chat_messages
    QUALIFY row_number() OVER (PARTITION BY psid ORDER BY sent_at NULLS LAST, message_id) = 1
)
SELECT psid, ad_id, referred_at, first_message FROM {{last_touch}} LEFT JOIN openers USING (psid)
