WITH wanted AS (
    FROM {{insight_records}} WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-06-21'
)
FROM {{upserted_spend}}
