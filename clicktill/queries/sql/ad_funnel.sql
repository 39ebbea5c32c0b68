WITH contacts AS (
    SELECT psid, ad_id, count(order_id) AS orders
    FROM {{order_matches_any_key}} WHERE psid IS NOT NULL AND ad_id IS NOT NULL GROUP BY ALL
), staged AS (
    SELECT *, psid IN (SELECT psid FROM chat_messages WHERE direction = 'in') AS has_written,
           psid IN (SELECT psid FROM chat_customers WHERE phone <> '') AS has_phone
    FROM contacts
)
SELECT ad_id, count(*) AS touched, count(*) FILTER (has_written) AS wrote,
       count(*) FILTER (has_written AND has_phone) AS with_phone,
       count(*) FILTER (has_written AND has_phone AND orders > 0) AS buyers,
       count(*) FILTER (has_written AND has_phone AND orders > 1) AS repeat_buyers
FROM staged
GROUP BY ad_id
