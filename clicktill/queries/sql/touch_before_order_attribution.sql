WITH winners AS (
    FROM {{order_touches}} WHERE referred_at <= ordered_at
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY referred_at DESC NULLS LAST, id DESC) = 1
)
SELECT order_id, o.ordered_at, o.revenue::BIGINT AS revenue, winners.psid, ad_id, referred_at
FROM pos_orders o LEFT JOIN winners USING (order_id)
