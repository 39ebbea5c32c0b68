WITH pos_orders AS {{order_webhook_ingest}}
SELECT ad_id, count(DISTINCT order_id) AS orders, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM {{order_credits}}
WHERE ad_id IS NOT NULL
GROUP BY ad_id
