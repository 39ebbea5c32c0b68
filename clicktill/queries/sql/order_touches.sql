-- Each order with every touch of its psids.
SELECT order_id, ordered_at, revenue, r.id, r.psid, ad_id, referred_at
FROM {{order_psids}} JOIN ad_referrals r USING (psid) JOIN pos_orders USING (order_id)
WHERE source = 'ADS'
