WITH ads AS (
    SELECT coalesce(first_ad, '(organic/unknown)') AS first_ad, count(*) AS customers,
           sum(clv)::BIGINT AS clv, sum(orders)::BIGINT AS orders
    FROM {{customer_value}} GROUP BY 1
)
SELECT first_ad, customers, clv,
       sign(clv) * ((2 * abs(clv) + customers) // nullif(2 * customers, 0)) AS avg_clv, orders
FROM ads
