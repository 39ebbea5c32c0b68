-- Every event object in the chat feed, with the referral that counts for it.
WITH bodies AS (
    SELECT payload_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM chat_payloads
), entries AS (
    SELECT payload_id, received_at,
           if((body->>'object') = 'instagram', 'instagram', 'facebook') AS platform,
           unnest(body->'$.entry[*]') AS entry,
           generate_subscripts(body->'$.entry[*]', 1) - 1 AS entry_pos
    FROM bodies
), events AS (
    SELECT *, unnest(entry->'$.messaging[*]') AS event,
           generate_subscripts(entry->'$.messaging[*]', 1) - 1 AS event_pos
    FROM entries
)
SELECT payload_id, entry_pos::INT AS entry_pos, event_pos::INT AS event_pos, received_at, platform,
       entry->>'id' AS page_id, event->>'$.sender.id' AS psid,
       event->>'$.recipient.id' AS recipient_id,
       coalesce(make_timestamptz(1000 * nullif(TRY_CAST(event->>'timestamp' AS BIGINT), 0)),
                received_at) AS event_at,
       event->'message' AS message,
       CASE WHEN (event->'referral')::VARCHAR NOT IN {{empty_json}} THEN event->'referral'
            WHEN (event->'$.message.referral')::VARCHAR NOT IN {{empty_json}}
            THEN event->'$.message.referral'
            WHEN (event->'$.postback.referral')::VARCHAR NOT IN {{empty_json}}
            THEN event->'$.postback.referral'
       END AS referral
FROM events
WHERE json_type(event) = 'OBJECT'
