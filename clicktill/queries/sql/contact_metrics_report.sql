WITH period AS (SELECT DATE '2026-06-01' AS since, DATE '2026-06-21' AS until)
SELECT (SELECT since FROM period) AS since, (SELECT until FROM period) AS until,
       'Asia/Ho_Chi_Minh' AS tz, count(psid) AS total_conversations,
       count(*) FILTER (is_new) AS new_contacts,
       greatest(total_conversations - new_contacts, 0) AS returning_contacts,
       count(*) FILTER (is_new AND psid IN {{touched_psids}}) AS new_contacts_from_ads
FROM {{active_in_period}}
