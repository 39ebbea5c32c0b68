-- Every message embedded in a conversation that has an id, and whether it can be stored.
WITH embedded AS (
    SELECT *, unnest(messages) AS item, (generate_subscripts(messages, 1) - 1)::INT AS message_pos
    FROM {{raw_conversations}} WHERE conversation_id IS NOT NULL
)
SELECT payload_id, conversation_pos, message_pos, item.id AS message_id, conversation_id,
       customer.id AS psid, page_id, platform,
       if(item."from".id = page_id, 'out', 'in') AS direction, item.message AS body,
       CASE WHEN regexp_full_match(item.created_time, '\d{4}-\d\d-\d\d[T ][\d:.]+')
            THEN TRY_CAST(item.created_time AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(item.created_time, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(item.created_time AS TIMESTAMPTZ)
       END AS sent_at,
       received_at,
       item.id IS NOT NULL AND (item.created_time IS NULL OR sent_at IS NOT NULL) AS is_valid
FROM embedded
