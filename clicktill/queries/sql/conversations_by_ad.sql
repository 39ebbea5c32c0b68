WITH period AS (SELECT DATE '2026-06-01' AS since, DATE '2026-06-21' AS until)
SELECT ad_id, count(*) AS conversations, count(*) FILTER (is_new) AS new_contacts
FROM {{active_in_period}} JOIN {{last_touch}} USING (psid)
GROUP BY ALL
