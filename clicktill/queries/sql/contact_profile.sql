WITH period AS (SELECT DATE '2026-06-01' AS since, DATE '2026-06-21' AS until), writers AS (
    SELECT psid, count(*) AS inbound_messages, min(sent_at) AS first_inbound_at,
           max(sent_at) AS last_inbound_at
    FROM chat_messages WHERE direction = 'in' AND psid IS NOT NULL GROUP BY psid
)
SELECT writers.*,
       CASE WHEN is_new THEN 'new' WHEN NOT is_new THEN 'returning' ELSE 'inactive' END AS status,
       earliest.psid IS NOT NULL AS from_ads, earliest.ad_id AS first_ad, latest.ad_id AS last_ad
FROM writers
LEFT JOIN {{active_in_period}} active ON active.psid = writers.psid
LEFT JOIN {{first_touch}} earliest ON earliest.psid = writers.psid
LEFT JOIN {{last_touch}} latest ON latest.psid = writers.psid
