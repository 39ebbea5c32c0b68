SELECT phone, first_ad, count(*) AS orders, coalesce(sum(revenue), 0)::BIGINT AS clv,
       min(ordered_at) AS first_order, max(ordered_at) AS last_order
FROM pos_orders LEFT JOIN {{first_touch_by_phone}} USING (phone)
WHERE phone <> ''
GROUP BY ALL
