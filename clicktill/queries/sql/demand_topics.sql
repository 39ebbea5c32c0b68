WITH asked AS (
    FROM {{inbound_days}} WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-21'
)
SELECT topic, count(message_id) AS messages, count(DISTINCT psid) AS contacts,
       row_number() OVER (ORDER BY count(message_id) DESC, topic)::INT AS topic_rank
FROM {{topic_patterns}} LEFT JOIN asked ON len([
    keyword FOR keyword IN string_split(pattern, '|') IF contains(lower(body), keyword)]) > 0
GROUP BY topic
