SELECT psid, ad_id, ref, source, referred_at
FROM ad_referrals
WHERE source = 'ADS'
QUALIFY row_number() OVER (PARTITION BY psid ORDER BY referred_at DESC NULLS LAST, id DESC) = 1
