WITH actions AS (FROM {{customer_actions}} WHERE kind IN ('referral', 'message')),
     all_messages AS {{messages_after_chat}},
     all_referrals AS {{referrals_append}}
SELECT psid, platform, page_id, phone, first_seen,
       (SELECT count(*) FROM all_messages m WHERE m.psid = c.psid) AS messages,
       (SELECT count(*) FROM all_referrals r WHERE r.psid = c.psid) AS referrals
FROM {{customers_after_actions}} c
