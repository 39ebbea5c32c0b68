SELECT ad_id, topic, count(*) AS messages, count(DISTINCT psid) AS contacts
FROM chat_messages JOIN {{last_touch}} USING (psid)
JOIN {{topic_patterns}} ON len([
    keyword FOR keyword IN string_split(pattern, '|') IF contains(lower(body), keyword)]) > 0
WHERE direction = 'in' AND ad_id IS NOT NULL
GROUP BY ALL
