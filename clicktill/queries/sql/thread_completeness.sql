WITH counted AS (
    SELECT conversation_id, count(*) AS found
    FROM chat_messages WHERE conversation_id IS NOT NULL GROUP BY ALL
)
SELECT conversation_id, message_count AS reported_messages, coalesce(found, 0) AS stored_messages,
       CASE WHEN t.conversation_id IS NULL THEN 'no_thread'
            WHEN message_count IS NULL THEN 'unknown'
            WHEN stored_messages < message_count THEN 'short'
            WHEN stored_messages > message_count THEN 'stale'
            ELSE 'complete'
       END AS status
FROM chat_threads t FULL JOIN counted USING (conversation_id)
