SELECT order_id, phone, psid, revenue::BIGINT AS revenue, products, branch, ordered_at,
       first_value(coalesce(received_at, created_at)) OVER (
           PARTITION BY order_id ORDER BY received_at NULLS FIRST) AS created_at
FROM (FROM pos_orders UNION ALL BY NAME FROM {{order_feed_normalize}})
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY received_at DESC NULLS LAST, payload_id DESC, pos DESC) = 1
