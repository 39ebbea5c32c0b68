WITH changes AS (
    SELECT ((received_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE - date)::INT AS age_days,
           spend - lag(coalesce(spend, 0)) OVER (
               PARTITION BY ad_id, date ORDER BY received_at NULLS FIRST, payload_id, pos) AS change
    FROM (FROM ad_spend UNION ALL BY NAME FROM {{insight_records}})
)
SELECT age_days, count(*) AS comparisons, count(*) FILTER (change <> 0) AS revised,
       sum(change)::BIGINT AS net_change, sum(abs(change))::BIGINT AS absolute_change
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
