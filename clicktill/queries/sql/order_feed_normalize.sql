WITH empty AS {{empty_json}}, bodies AS (
    SELECT payload_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
           if(json_type(body) = 'ARRAY', body->'$[*]', [body]) AS elements
    FROM crm_payloads WHERE route = 'orders'
), items AS (
    SELECT payload_id, received_at, unnest(elements) AS item,
           generate_subscripts(elements, 1) - 1 AS pos
    FROM bodies
), chosen AS (
    SELECT *,
           CASE WHEN (item->'order_id')::VARCHAR NOT IN (FROM empty) THEN item->>'order_id'
                WHEN (item->'id')::VARCHAR NOT IN (FROM empty) THEN item->>'id'
           END AS id_text,
           CASE WHEN (item->'revenue')::VARCHAR NOT IN (FROM empty) THEN item->>'revenue'
                WHEN (item->'total')::VARCHAR NOT IN (FROM empty) THEN item->>'total'
           END AS amount_text,
           CASE WHEN (item->'ordered_at')::VARCHAR NOT IN (FROM empty) THEN item->>'ordered_at'
                WHEN (item->'created_at')::VARCHAR NOT IN (FROM empty) THEN item->>'created_at'
           END AS time_text,
           CASE WHEN (item->'phone')::VARCHAR NOT IN (FROM empty)
                THEN regexp_replace(item->>'phone', '[^0-9]', '', 'g')
           END AS digits,
           CASE WHEN (item->'products')::VARCHAR NOT IN (FROM empty) THEN item->>'products'
                ELSE item->>'items_text'
           END AS products
    FROM items WHERE json_type(item) = 'OBJECT'
), converted AS (
    SELECT *, regexp_replace(id_text, '^[\t-\r\pZ]+|[\t-\r\pZ]+$', '', 'g') AS order_id,
           CASE WHEN regexp_full_match(amount_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN round_even(TRY_CAST(amount_text AS DOUBLE), 0) ELSE 0
           END AS amount,
           CASE WHEN time_text IS NULL THEN received_at
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN TRY_CAST(time_text AS TIMESTAMP) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN TRY_CAST(time_text AS TIMESTAMPTZ)
           END AS ordered_at
    FROM chosen
)
SELECT payload_id, pos::INT AS pos, received_at, order_id,
       CASE WHEN digits LIKE '84%' THEN '0' || digits[3:]
            WHEN digits LIKE '0%' THEN digits
            WHEN digits <> '' THEN '0' || digits
       END AS phone,
       item->>'psid' AS psid, amount::BIGINT AS revenue, products, item->>'branch' AS branch,
       ordered_at
FROM converted
WHERE order_id <> '' AND ordered_at IS NOT NULL AND abs(amount) < 1e14
