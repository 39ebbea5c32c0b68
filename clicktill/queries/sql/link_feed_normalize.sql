WITH links AS (
    SELECT payload_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
           regexp_replace(body->>'phone', '[^0-9]', '', 'g') AS digits
    FROM crm_payloads WHERE route = 'link'
)
SELECT payload_id, received_at, body->>'psid' AS psid,
       CASE WHEN digits LIKE '84%' THEN '0' || digits[3:]
            WHEN digits LIKE '0%' THEN digits
            WHEN digits <> '' THEN '0' || digits
       END AS phone,
       body->>'name' AS name
FROM links
WHERE (body->>'psid') <> '' AND digits <> '' AND (body->'phone')::VARCHAR NOT IN {{empty_json}}
  AND json_type(body->'phone') NOT IN ('ARRAY', 'OBJECT')
