-- Each order with its own psid or, if it has none, with every holder of its phone.
SELECT order_id, psid FROM pos_orders WHERE psid IS NOT NULL
UNION ALL
SELECT order_id, c.psid FROM pos_orders o JOIN chat_customers c USING (phone) WHERE o.psid IS NULL
