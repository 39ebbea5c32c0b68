WITH RECURSIVE links AS (
    FROM {{phone_links}} WHERE NOT is_placeholder
), reached(psid, other) AS (
    SELECT psid, psid
    FROM (SELECT psid FROM chat_customers UNION SELECT psid FROM pos_orders) WHERE psid <> ''
    UNION
    SELECT reached.psid, onward.psid
    FROM reached JOIN links ON links.psid = other JOIN links onward ON onward.phone = links.phone
)
SELECT reached.psid, min(other) AS person_id, count(DISTINCT other) AS psids,
       count(DISTINCT phone) AS phones
FROM reached LEFT JOIN links ON links.psid = other
GROUP BY ALL
