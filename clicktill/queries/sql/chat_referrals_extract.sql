SELECT * EXCLUDE (received_at, platform) FROM {{received_referrals}}
