WITH writers AS (
    SELECT psid, max(sent_at) AS last_inbound_at, first(body ORDER BY sent_at, message_id) AS opener
    FROM {{inbound_days}} WHERE psid IS NOT NULL GROUP BY psid
)
SELECT row_number() OVER (ORDER BY last_inbound_at DESC, psid)::INT AS list_rank,
       right(psid, 6) AS psid_tail, opener[:50] AS first_message,
       if(psid IN {{touched_psids}}, 'ads', 'organic') AS origin, last_inbound_at,
       strftime(last_inbound_at AT TIME ZONE 'Asia/Ho_Chi_Minh', '%H:%M') AS local_time
FROM writers
QUALIFY list_rank <= 5
