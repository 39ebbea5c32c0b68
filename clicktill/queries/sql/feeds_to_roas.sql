WITH period AS (SELECT DATE '2026-06-01' AS since, DATE '2026-07-21' AS until),
     chat_customers AS {{refreshed_phones}},
     chat_messages AS {{refreshed_messages}},
     ad_referrals AS {{referrals_append}},
     pos_orders AS {{order_webhook_ingest}},
     wanted AS {{insight_records}},
     ad_spend AS {{upserted_spend}}
FROM {{attribution_in_period}}
