WITH known AS (
    SELECT message_id FROM chat_messages UNION SELECT message_id FROM {{received_messages}}
)
SELECT page_id, (sent_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS day,
       count(*) AS history_messages,
       count(*) FILTER (known.message_id IS NULL) AS missed,
       ((2000 * missed + history_messages) // nullif(2 * history_messages, 0)) / 10 AS missed_pct
FROM {{first_history_copies}} copies LEFT JOIN known ON known.message_id = copies.message_id
GROUP BY 1, 2
