WITH judged AS (
    SELECT order_id, branch, revenue,
           CASE WHEN count(t.ad_id) > 0 THEN 'attributed'
                WHEN count(t.psid) > 0 THEN 'touch_without_ad'
                WHEN o.psid IS NULL AND o.phone IS NULL THEN 'no_key'
                WHEN count(p.psid) = 0 THEN 'unknown_phone'
                ELSE 'no_touch'
           END AS status
    FROM pos_orders o
    LEFT JOIN {{order_psids}} p USING (order_id)
    LEFT JOIN {{last_touch}} t ON t.psid = p.psid
    GROUP BY order_id, branch, revenue, o.psid, o.phone
)
SELECT branch, status, count(*) AS orders, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM judged
GROUP BY ALL
