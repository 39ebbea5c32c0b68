-- Every copy of a conversation in the history feed, with its customer.
WITH copies AS (
    SELECT payload_id, received_at, page_id, platform, unnest(data) AS conversation,
           (generate_subscripts(data, 1) - 1)::INT AS conversation_pos
    FROM history_pages
)
SELECT * EXCLUDE (conversation), conversation.id AS conversation_id, conversation.message_count,
       conversation.messages.data AS messages,
       [person FOR person IN conversation.participants.data
        IF person.id IS DISTINCT FROM page_id][1] AS customer
FROM copies
