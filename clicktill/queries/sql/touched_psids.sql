-- The psids that have clicked an ad.
SELECT DISTINCT psid FROM ad_referrals WHERE source = 'ADS' AND psid IS NOT NULL
