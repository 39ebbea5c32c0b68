-- Each psid and phone seen together, and whether the phone is a placeholder.
SELECT psid, phone, count(*) OVER (PARTITION BY phone) > 20 AS is_placeholder
FROM (SELECT psid, phone FROM chat_customers UNION SELECT psid, phone FROM pos_orders)
WHERE psid <> '' AND phone <> ''
