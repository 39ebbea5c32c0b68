SELECT day, count(DISTINCT m.psid) AS contacts, count(DISTINCT t.psid) AS contacts_from_ads,
       ((2000 * contacts_from_ads + contacts) // nullif(2 * contacts, 0)) / 10 AS ads_share_pct,
       count(DISTINCT ad_id) AS active_ads
FROM {{inbound_days}} m LEFT JOIN {{last_touch}} t ON t.psid = m.psid
WHERE m.psid IS NOT NULL
GROUP BY day
