FROM {{customer_value}} ORDER BY clv DESC, phone LIMIT 500
