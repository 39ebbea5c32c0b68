WITH chat_messages AS {{messages_after_chat}}, ad_referrals AS {{referrals_append}}
FROM {{daily_kpis}}
