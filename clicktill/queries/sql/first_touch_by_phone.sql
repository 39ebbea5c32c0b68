SELECT phone, psid, ad_id AS first_ad, referred_at
FROM chat_customers JOIN {{first_touch}} USING (psid)
WHERE phone <> ''
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY referred_at NULLS LAST, psid) = 1
