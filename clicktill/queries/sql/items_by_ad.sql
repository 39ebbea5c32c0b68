WITH credited AS (
    SELECT order_id, ad_id FROM {{order_touches}}
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY referred_at DESC NULLS LAST, id DESC) = 1
), listed AS (
    SELECT ad_id, coalesce(revenue, 0) AS revenue,
           list_distinct([nullif(trim(regexp_replace(piece, '[\t-\r\pZ]+', ' ', 'g')), '')
                          FOR piece IN regexp_split_to_array(lower(products), '[,;]')]) AS named,
           if(len(named) > 0, named, [NULL]) AS items
    FROM credited JOIN pos_orders USING (order_id)
    WHERE ad_id IS NOT NULL
)
SELECT ad_id, item, count(*) AS orders, sum(revenue::DOUBLE / len(items)) AS revenue
FROM (SELECT *, unnest(items) AS item FROM listed)
GROUP BY ad_id, item
