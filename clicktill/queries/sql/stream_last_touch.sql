WITH ad_referrals AS {{referrals_append}}
SELECT psid, ad_id, ref, referred_at,
       (SELECT count(*) FROM ad_referrals WHERE source = 'ADS' AND psid = latest.psid) AS touches
FROM {{last_touch}} latest
WHERE psid IS NOT NULL
