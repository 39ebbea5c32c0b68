SELECT id, psid, ad_id, referred_at, message_id, sent_at
FROM ad_referrals JOIN chat_messages USING (psid)
WHERE source = 'ADS' AND direction = 'in'
  AND sent_at BETWEEN referred_at AND referred_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, message_id) = 1
