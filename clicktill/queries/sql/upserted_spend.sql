-- The spend table after upserting the insight records in `wanted`.
SELECT ad_id, date, spend::BIGINT AS spend, impressions, clicks, reach, results_msg, ad_name,
       coalesce(received_at, synced_at) AS synced_at
FROM (FROM ad_spend UNION ALL BY NAME FROM wanted)
QUALIFY row_number() OVER (
    PARTITION BY ad_id, date ORDER BY received_at DESC NULLS LAST, payload_id DESC, pos DESC) = 1
