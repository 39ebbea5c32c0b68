WITH writers AS (
    SELECT DISTINCT page_id, platform, psid FROM {{received_messages}} WHERE direction = 'in'
), clicks AS (
    FROM {{received_referrals}} WHERE source = 'ADS'
)
SELECT page_id, platform, count(DISTINCT psid) AS contacts,
       count(DISTINCT psid) FILTER (source IS NOT NULL) AS contacts_from_ads,
       count(DISTINCT psid) FILTER (ad_id <> '') AS contacts_with_ad_id,
       ((2000 * contacts_with_ad_id + contacts_from_ads) // nullif(2 * contacts_from_ads, 0)) / 10
           AS ad_id_pct
FROM writers LEFT JOIN clicks USING (page_id, platform, psid)
GROUP BY 1, 2
