-- The flagship report for the one-row table `period`.
WITH facts AS (
    SELECT ad_id, spend, results_msg FROM ad_spend SEMI JOIN period ON date BETWEEN since AND until
    UNION ALL BY NAME
    SELECT ad_id, psid, is_new FROM {{active_in_period}} JOIN {{last_touch}} USING (psid)
    UNION ALL BY NAME
    SELECT ad_id, order_id, revenue FROM {{order_credits}}
    SEMI JOIN period ON (ordered_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE BETWEEN since AND until
), ads AS (
    SELECT ad_id, coalesce(sum(spend), 0)::BIGINT AS spend,
           coalesce(sum(results_msg), 0)::BIGINT AS results_msg, count(psid) AS conversations,
           count(*) FILTER (is_new) AS new_contacts, count(DISTINCT order_id) AS orders,
           coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM facts WHERE ad_id IS NOT NULL GROUP BY ad_id
)
SELECT *,
       CASE WHEN spend > 0
            THEN sign(revenue) * ((200 * abs(revenue::HUGEINT) + spend) // (2 * spend)) / 100
       END AS roas
FROM ads
