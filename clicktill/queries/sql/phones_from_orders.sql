WITH found AS (
    SELECT psid, phone FROM {{order_feed_normalize}} WHERE psid <> '' AND phone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY psid ORDER BY received_at, payload_id, pos) = 1
)
SELECT psid, coalesce(nullif(c.phone, ''), found.phone, c.phone) AS phone,
       coalesce(c.phone, '') = '' AND found.phone IS NOT NULL AS updated
FROM chat_customers c LEFT JOIN found USING (psid)
