-- All columns of the purchase propensity but the learned score.
WITH firsts AS (
    SELECT psid, min(sent_at) AS first_inbound_at,
           (first_inbound_at AT TIME ZONE 'UTC')::DATE AS first_day
    FROM {{inbound_days}} WHERE psid IS NOT NULL GROUP BY psid
)
SELECT psid, first_inbound_at,
       CASE WHEN first_day < DATE '2026-05-01' THEN 'train'
            WHEN first_day BETWEEN DATE '2026-05-15' AND DATE '2026-06-09' THEN 'test'
            ELSE 'other'
       END AS split,
       EXISTS (
           FROM pos_orders o
           WHERE (o.psid = firsts.psid OR o.phone = nullif(c.phone, ''))
             AND ordered_at BETWEEN first_inbound_at AND first_inbound_at + INTERVAL 336 HOUR
       ) AS bought
FROM firsts LEFT JOIN chat_customers c USING (psid)
