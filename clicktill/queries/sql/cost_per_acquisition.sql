SELECT ad_id, conversations, spend, orders, roas,
       sign(spend) * ((2 * abs(spend) + conversations) // nullif(2 * conversations, 0))
           AS cost_per_conversation,
       sign(spend) * ((2 * abs(spend) + orders) // nullif(2 * orders, 0)) AS cost_per_order
FROM {{ad_attribution_report}}
