WITH shared AS (
    SELECT phone, count(*) AS customers, count(source) AS touched_customers,
           count(DISTINCT ad_id) AS ads
    FROM chat_customers LEFT JOIN {{last_touch}} USING (psid)
    WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1
), repeats AS (
    SELECT order_id, count(*) - 1 AS extra FROM {{order_credits}} GROUP BY order_id
)
SELECT shared.*, count(order_id) AS orders, coalesce(sum(revenue), 0)::BIGINT AS revenue,
       coalesce(sum(revenue::BIGINT * extra), 0)::BIGINT AS excess_revenue
FROM shared LEFT JOIN pos_orders USING (phone) LEFT JOIN repeats USING (order_id)
GROUP BY ALL
