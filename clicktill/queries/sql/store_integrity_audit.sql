WITH cells AS (
    SELECT 'chat_customers' AS table_name,
           unnest(['psid', 'platform', 'page_id', 'phone']) AS column_name,
           unnest([psid, platform, page_id, phone]) AS value FROM chat_customers
    UNION ALL SELECT 'chat_threads', unnest(['conversation_id', 'psid', 'platform', 'page_id']),
           unnest([conversation_id, psid, platform, page_id]) FROM chat_threads
    UNION ALL SELECT 'chat_messages',
           unnest(['message_id', 'conversation_id', 'psid', 'direction']),
           unnest([message_id, conversation_id, psid, direction]) FROM chat_messages
    UNION ALL SELECT 'ad_referrals', unnest(['id', 'psid', 'conversation_id', 'ad_id']),
           unnest([id::VARCHAR, psid, conversation_id, ad_id]) FROM ad_referrals
    UNION ALL SELECT 'pos_orders', unnest(['order_id', 'psid', 'phone']),
           unnest([order_id, psid, phone]) FROM pos_orders
    UNION ALL SELECT 'ad_spend', unnest(['ad_id,date', 'ad_id']),
           unnest([ad_id || ',' || date, ad_id]) FROM ad_spend
), checks(table_name, column_name, rule, target) AS (VALUES
    ('chat_customers', 'psid', 'key', NULL), ('chat_threads', 'conversation_id', 'key', NULL),
    ('chat_messages', 'message_id', 'key', NULL), ('ad_referrals', 'id', 'key', NULL),
    ('pos_orders', 'order_id', 'key', NULL), ('ad_spend', 'ad_id,date', 'key', NULL),
    ('chat_customers', 'platform', 'required', NULL),
    ('chat_customers', 'page_id', 'required', NULL),
    ('chat_threads', 'platform', 'required', NULL), ('chat_threads', 'page_id', 'required', NULL),
    ('chat_customers', 'platform', 'allowed', NULL), ('chat_threads', 'platform', 'allowed', NULL),
    ('chat_messages', 'direction', 'allowed', NULL),
    ('chat_threads', 'psid', 'reference', 'chat_customers'),
    ('chat_messages', 'psid', 'reference', 'chat_customers'),
    ('ad_referrals', 'psid', 'reference', 'chat_customers'),
    ('pos_orders', 'psid', 'reference', 'chat_customers'),
    ('pos_orders', 'phone', 'reference', 'chat_customers'),
    ('chat_messages', 'conversation_id', 'reference', 'chat_threads'),
    ('ad_referrals', 'conversation_id', 'reference', 'chat_threads'),
    ('ad_referrals', 'ad_id', 'reference', 'ad_spend')
), counted AS (
    SELECT table_name, column_name, value, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT k.table_name, k.column_name, rule,
       coalesce(sum(c.copies) FILTER (
           rule IN ('key', 'required') OR c.value IS NOT NULL), 0)::BIGINT AS checked,
       coalesce(sum(c.copies) FILTER (CASE
           WHEN rule = 'key' THEN c.value IS NULL OR c.copies > 1
           WHEN rule = 'required' THEN c.value IS NULL
           WHEN rule = 'reference' THEN c.value IS NOT NULL AND t.value IS NULL
           WHEN k.column_name = 'platform' THEN c.value NOT IN ('facebook', 'instagram')
           ELSE c.value NOT IN ('in', 'out') END), 0)::BIGINT AS failed
FROM checks k
LEFT JOIN counted c ON c.table_name = k.table_name AND c.column_name = k.column_name
LEFT JOIN counted t
       ON t.table_name = k.target AND t.column_name = k.column_name AND t.value = c.value
GROUP BY ALL
