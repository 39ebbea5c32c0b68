SELECT * EXCLUDE (message, referral) FROM {{raw_chat_events}}
