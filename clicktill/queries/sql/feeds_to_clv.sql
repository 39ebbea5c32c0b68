WITH chat_customers AS (FROM chat_customers LIMIT 0),
     chat_messages AS (FROM chat_messages LIMIT 0),
     ad_referrals AS (FROM ad_referrals LIMIT 0),
     pos_orders AS (FROM pos_orders LIMIT 0)
FROM (
    WITH chat_customers AS {{refreshed_phones}},
         ad_referrals AS {{referrals_append}},
         pos_orders AS {{order_webhook_ingest}}
    FROM {{clv_by_ad_report}}
)
