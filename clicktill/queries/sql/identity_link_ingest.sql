WITH actions AS (FROM {{customer_actions}} WHERE kind = 'link')
FROM {{customers_after_actions}}
