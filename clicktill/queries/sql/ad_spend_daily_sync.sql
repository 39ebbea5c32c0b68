WITH wanted AS (
    FROM {{insight_records}}
    WHERE (received_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE - date BETWEEN 1 AND 3
)
FROM {{upserted_spend}}
