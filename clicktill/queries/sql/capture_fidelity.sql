WITH days AS (
    SELECT (sent_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS day,
           count(DISTINCT psid) FILTER (psid IN {{touched_psids}}) AS traced
    FROM chat_messages WHERE sent_at IS NOT NULL GROUP BY 1
), reports AS (
    SELECT date AS day, sum(results_msg)::BIGINT AS reported FROM ad_spend GROUP BY 1
)
SELECT day, traced AS attributed_contacts, reported AS reported_conversations,
       ((2000 * traced + reported) // nullif(2 * reported, 0)) / 10 AS fidelity_pct
FROM days LEFT JOIN reports USING (day)
