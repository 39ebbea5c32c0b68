-- Everything in the live feeds that bears on a customer, numbered in arrival order.
SELECT kind, psid, platform, page_id, name, phone, seen_at, received_at,
       row_number() OVER (
           ORDER BY received_at, payload_id, entry_pos NULLS LAST, event_pos, pos, kind DESC
       ) AS turn
FROM (
    SELECT 'referral' AS kind, referred_at AS seen_at, * REPLACE ('facebook' AS platform)
    FROM {{received_referrals}}
    UNION ALL BY NAME
    SELECT 'message' AS kind, sent_at AS seen_at,
           * REPLACE (if(direction = 'in', phone, NULL) AS phone)
    FROM {{received_messages}}
    UNION ALL BY NAME
    SELECT 'order' AS kind, * FROM {{order_feed_normalize}} WHERE psid <> ''
    UNION ALL BY NAME
    SELECT 'link' AS kind, received_at AS seen_at, 'facebook' AS platform, '' AS page_id, *
    FROM {{link_feed_normalize}}
)
