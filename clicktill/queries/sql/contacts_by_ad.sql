SELECT ad_id, count(*) AS contacts FROM {{last_touch}} GROUP BY ALL
