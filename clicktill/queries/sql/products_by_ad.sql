SELECT ad_id, products, count(DISTINCT order_id) AS orders,
       coalesce(sum(o.revenue), 0)::BIGINT AS revenue
FROM {{order_credits}} JOIN pos_orders o USING (order_id)
WHERE ad_id IS NOT NULL AND (o.ordered_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE
      BETWEEN DATE '2026-05-01' AND DATE '2026-06-21'
GROUP BY ALL
