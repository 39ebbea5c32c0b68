WITH period AS (SELECT DATE '2026-05-01' AS since, DATE '2026-06-21' AS until)
FROM {{attribution_in_period}}
