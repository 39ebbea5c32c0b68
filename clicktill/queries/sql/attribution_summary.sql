WITH sums AS (
    SELECT coalesce(sum(spend), 0) AS cost, coalesce(sum(revenue), 0) AS earned, count(*) AS ads
    FROM {{ad_attribution_report}}
), divided AS (
    SELECT *, abs(100 * earned) // abs(nullif(cost, 0)) AS cents,
           2 * (abs(100 * earned) % abs(nullif(cost, 0))) AS doubled_rest
    FROM sums
)
SELECT cost::BIGINT AS spend, earned::BIGINT AS revenue,
       sign(earned) * sign(cost) * (cents + (doubled_rest + cents % 2 > abs(cost))::INT) / 100
           AS roas,
       ads AS ads_count
FROM divided
