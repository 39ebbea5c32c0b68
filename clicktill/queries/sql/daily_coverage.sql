SELECT day, count(psid) AS contacts,
       count(*) FILTER (psid IN {{touched_psids}}) AS attributed_contacts,
       ((2000 * attributed_contacts + contacts) // nullif(2 * contacts, 0)) / 10 AS coverage_pct
FROM (SELECT DISTINCT (sent_at AT TIME ZONE 'UTC')::DATE AS day, psid FROM chat_messages)
WHERE day IS NOT NULL
GROUP BY day
