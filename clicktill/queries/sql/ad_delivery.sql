WITH ads AS (
    SELECT ad_id, arg_max(ad_name, date) FILTER (ad_name IS NOT NULL) AS ad_name,
           coalesce(sum(spend), 0)::BIGINT AS spend,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(results_msg), 0)::BIGINT AS results_msg,
           sum(spend::BIGINT) FILTER (impressions IS NOT NULL) AS on_impressions,
           sum(spend::BIGINT) FILTER (clicks IS NOT NULL) AS on_clicks,
           sum(spend::BIGINT) FILTER (results_msg IS NOT NULL) AS on_results
    FROM ad_spend GROUP BY ad_id
)
SELECT ad_id, ad_name, spend, impressions, clicks, results_msg,
       (sign(on_impressions) * ((2000 * abs(on_impressions) + impressions)
                                // nullif(2 * impressions, 0)))::BIGINT AS cost_per_mille,
       (sign(on_clicks) * ((2 * abs(on_clicks) + clicks)
                           // nullif(2 * clicks, 0)))::BIGINT AS cost_per_click,
       (sign(on_results) * ((2 * abs(on_results) + results_msg)
                            // nullif(2 * results_msg, 0)))::BIGINT AS cost_per_result
FROM ads
