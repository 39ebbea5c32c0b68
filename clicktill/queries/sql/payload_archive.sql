SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS payloads,
       count(*) - count(payload) AS null_payloads, count(DISTINCT payload) AS distinct_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM chat_payloads
GROUP BY ALL
