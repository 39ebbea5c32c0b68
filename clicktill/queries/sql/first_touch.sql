SELECT psid, ad_id, referred_at
FROM ad_referrals
WHERE source = 'ADS'
QUALIFY row_number() OVER (PARTITION BY psid ORDER BY referred_at NULLS LAST, id) = 1
