WITH pending AS (
    SELECT psid, count(*) AS missing_messages
    FROM chat_messages WHERE conversation_id IS NULL AND psid IS NOT NULL
    GROUP BY psid HAVING bool_or(sent_at >= TIMESTAMPTZ '2026-06-17 00:00:00+00')
), answers AS (
    SELECT * FROM thread_lookups WHERE conversation_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY psid ORDER BY page_rank, result_pos NULLS LAST, conversation_id, page_id) = 1
)
SELECT psid, missing_messages, conversation_id, page_id,
       psid IN (SELECT psid FROM thread_lookups) AS asked
FROM pending LEFT JOIN answers USING (psid)
