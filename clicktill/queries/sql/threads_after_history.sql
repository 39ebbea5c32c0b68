WITH versions AS (
    FROM chat_threads
    UNION ALL BY NAME
    SELECT *, false AS is_new_contact, received_at AS created_at FROM {{history_threads_extract}}
), numbered AS (
    SELECT *, count(*) OVER (PARTITION BY conversation_id) AS copies,
           row_number() OVER (
               PARTITION BY conversation_id
               ORDER BY received_at NULLS FIRST, payload_id, conversation_pos) AS place
    FROM versions
)
SELECT conversation_id, oldest.psid, oldest.page_id, oldest.platform, oldest.first_message_at,
       newest.last_message_at, newest.message_count, oldest.is_new_contact, oldest.created_at
FROM numbered oldest JOIN numbered newest USING (conversation_id)
WHERE oldest.place = 1 AND newest.place = newest.copies
