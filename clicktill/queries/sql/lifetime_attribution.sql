WITH ads AS (
    SELECT ad_id, count(DISTINCT psid) AS contacts, count(DISTINCT order_id) AS orders,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           (SELECT coalesce(sum(spend), 0)::BIGINT FROM ad_spend WHERE ad_id = matches.ad_id)
               AS spend
    FROM {{order_matches_any_key}} matches GROUP BY ad_id
)
SELECT *,
       CASE WHEN spend > 0
            THEN sign(revenue) * ((200 * abs(revenue::HUGEINT) + spend) // (2 * spend)) / 100
       END AS roas
FROM ads
