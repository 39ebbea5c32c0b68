WITH contacts AS (
    SELECT psid, ad_id, phone FROM {{last_touch}} LEFT JOIN chat_customers USING (psid)
), matches AS (
    SELECT psid, order_id, if(count(*) = 2, 'both', min(key)) AS matched_on
    FROM (SELECT psid, order_id, 'psid' AS key FROM contacts JOIN pos_orders USING (psid)
          UNION ALL
          SELECT contacts.psid, order_id, 'phone' FROM contacts JOIN pos_orders USING (phone))
    GROUP BY ALL
)
SELECT contacts.psid, order_id, ad_id, matched_on, revenue::BIGINT AS revenue
FROM contacts LEFT JOIN matches USING (psid) LEFT JOIN pos_orders USING (order_id)
