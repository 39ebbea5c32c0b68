WITH old AS {{ad_attribution_report}}, new AS (
    WITH chat_customers AS {{live_feeds_ingest}},
         chat_messages AS {{messages_after_chat}},
         ad_referrals AS {{referrals_append}},
         pos_orders AS {{order_webhook_ingest}},
         ad_spend AS {{spend_after_range_sync}}
    FROM {{ad_attribution_report}}
)
SELECT ad_id,
       coalesce(old.spend, 0) AS spend_before,
       coalesce(new.spend, 0) AS spend_after,
       coalesce(old.conversations, 0) AS conversations_before,
       coalesce(new.conversations, 0) AS conversations_after,
       coalesce(old.orders, 0) AS orders_before,
       coalesce(new.orders, 0) AS orders_after,
       coalesce(old.revenue, 0) AS revenue_before,
       coalesce(new.revenue, 0) AS revenue_after
FROM old FULL JOIN new USING (ad_id)
WHERE spend_before <> spend_after OR conversations_before <> conversations_after
   OR orders_before <> orders_after OR revenue_before <> revenue_after
