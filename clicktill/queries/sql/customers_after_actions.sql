-- The customers table once the customer actions in `actions` are applied.
WITH everyone AS (
    SELECT *, 0 AS created_in FROM chat_customers
    UNION ALL BY NAME
    SELECT psid, platform, page_id, seen_at AS first_seen, received_at AS created_at,
           turn AS created_in
    FROM actions ANTI JOIN chat_customers USING (psid)
    WHERE kind <> 'order'
    QUALIFY row_number() OVER (PARTITION BY psid ORDER BY turn) = 1
), learned AS (
    SELECT psid, arg_max(a.phone, turn) FILTER (kind = 'link') AS linked_phone,
           arg_max(a.name, turn) FILTER (a.name IS NOT NULL) AS linked_name,
           arg_min(a.phone, turn) FILTER (a.phone IS NOT NULL AND turn >= created_in) AS first_phone
    FROM actions a JOIN everyone USING (psid)
    GROUP BY psid
)
SELECT psid, platform, page_id, coalesce(linked_name, name) AS name,
       coalesce(linked_phone, nullif(phone, ''), first_phone, phone) AS phone,
       first_seen, created_at
FROM everyone LEFT JOIN learned USING (psid)
