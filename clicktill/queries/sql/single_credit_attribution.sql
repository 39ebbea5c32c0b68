WITH credited AS (
    SELECT ad_id, order_id, revenue FROM {{order_touches}}
    WHERE (ordered_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE
          BETWEEN DATE '2026-05-01' AND DATE '2026-06-21'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY referred_at DESC NULLS LAST, id DESC) = 1
), spent AS (
    SELECT ad_id, spend FROM ad_spend WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-06-21'
), ads AS (
    SELECT ad_id, coalesce(sum(spend), 0)::BIGINT AS spend, count(order_id) AS orders,
           coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM (FROM credited UNION ALL BY NAME FROM spent) WHERE ad_id IS NOT NULL GROUP BY ad_id
)
SELECT *,
       CASE WHEN spend > 0
            THEN sign(revenue) * ((200 * abs(revenue::HUGEINT) + spend) // (2 * spend)) / 100
       END AS roas
FROM ads
