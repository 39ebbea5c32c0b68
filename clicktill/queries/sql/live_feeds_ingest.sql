WITH actions AS {{customer_actions}}
FROM {{customers_after_actions}}
