WITH pairs AS (
    SELECT order_id, chat_customers.psid AS customer_psid,
           coalesce(pos_orders.psid, customer_psid) AS credited_psid, revenue, ordered_at
    FROM pos_orders LEFT JOIN chat_customers USING (phone)
)
SELECT order_id, customer_psid, credited_psid, ad_id, revenue::BIGINT AS revenue, ordered_at
FROM pairs JOIN {{last_touch}} ON psid = credited_psid
