WITH per_order AS (
    SELECT order_id, coalesce(revenue, 0) AS amount, list(DISTINCT ad_id) AS ads,
           first(ad_id ORDER BY referred_at NULLS LAST, id) AS first_ad,
           first(ad_id ORDER BY referred_at DESC NULLS LAST, id DESC) AS last_ad
    FROM {{order_touches}} WHERE ad_id IS NOT NULL GROUP BY ALL
)
SELECT ad_id, sum(if(ad_id = first_ad, amount, 0))::BIGINT AS first_touch_revenue,
       sum(if(ad_id = last_ad, amount, 0))::BIGINT AS last_touch_revenue,
       sum(amount::DOUBLE / len(ads)) AS even_revenue, count(*) AS orders_touched
FROM (SELECT *, unnest(ads) AS ad_id FROM per_order)
GROUP BY ad_id
