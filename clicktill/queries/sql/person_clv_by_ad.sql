WITH clusters AS {{identity_clusters}}, phone_people AS (
    SELECT DISTINCT phone, if(is_placeholder, NULL, person_id) AS person_id
    FROM {{phone_links}} JOIN clusters USING (psid)
), owned AS (
    SELECT revenue,
           CASE WHEN o.psid <> '' THEN 'cluster ' || clusters.person_id
                WHEN phone_people.phone IS NOT NULL THEN 'cluster ' || phone_people.person_id
                WHEN o.phone <> '' THEN 'phone ' || o.phone
           END AS person
    FROM pos_orders o
    LEFT JOIN clusters ON clusters.psid = o.psid
    LEFT JOIN phone_people ON phone_people.phone = o.phone
), openers AS (
    SELECT 'cluster ' || person_id AS person, ad_id
    FROM ad_referrals JOIN clusters USING (psid) WHERE source = 'ADS'
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY referred_at NULLS LAST, id) = 1
)
SELECT coalesce(ad_id, '(organic/unknown)') AS first_ad, count(DISTINCT person) AS persons,
       count(*) AS orders, coalesce(sum(revenue), 0)::BIGINT AS clv
FROM owned LEFT JOIN openers USING (person)
WHERE person IS NOT NULL
GROUP BY 1
