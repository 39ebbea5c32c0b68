WITH days AS (
    SELECT ad_id, day, coalesce(sum(spend), 0)::BIGINT AS day_spend,
           coalesce(sum(revenue), 0)::BIGINT AS day_revenue
    FROM (SELECT ad_id, date AS day, spend FROM ad_spend
          UNION ALL BY NAME
          SELECT ad_id, (ordered_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS day, revenue
          FROM {{order_credits}})
    WHERE ad_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT today.*, sum(past.day_spend)::BIGINT AS spend, sum(past.day_revenue)::BIGINT AS revenue
    FROM days today
    JOIN days past ON past.ad_id = today.ad_id AND past.day BETWEEN today.day - 6 AND today.day
    GROUP BY ALL
)
SELECT ad_id, day, day_spend AS spend, day_revenue AS revenue, weeks.spend AS spend_7d,
       weeks.revenue AS revenue_7d,
       CASE WHEN spend > 0
            THEN sign(revenue) * ((200 * abs(revenue::HUGEINT) + spend) // (2 * spend)) / 100
       END AS roas_7d
FROM weeks
