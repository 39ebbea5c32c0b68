-- Every acceptable ad-day record, with its list of actions.
WITH records AS (
    SELECT payload_id, received_at, account_id, unnest(data) AS record,
           generate_subscripts(data, 1) - 1 AS pos
    FROM insight_pages
), texts AS (
    SELECT *, coalesce(nullif(record.spend, ''), '0') AS spend_text,
           [coalesce(nullif(figure, ''), '0')
            FOR figure IN [record.impressions, record.clicks, record.reach]] AS counts,
           [action.value FOR action IN record.actions
            IF action.action_type = 'onsite_conversion.messaging_conversation_started_7d'][1]
               AS started
    FROM records
)
SELECT payload_id, pos::INT AS pos, received_at, account_id, record.ad_id,
       TRY_CAST(record.date_start AS DATE) AS date,
       TRY_CAST(round_even(TRY_CAST(spend_text AS DOUBLE), 0) AS BIGINT) AS spend,
       counts[1]::BIGINT AS impressions, counts[2]::BIGINT AS clicks, counts[3]::BIGINT AS reach,
       CASE WHEN regexp_full_match(started, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN trunc(started::DOUBLE)::BIGINT ELSE 0
       END AS results_msg,
       record.ad_name, record.actions
FROM texts
WHERE record.ad_id IS NOT NULL
  AND regexp_full_match(record.date_start, '\d{4}-\d\d-\d\d') AND date IS NOT NULL
  AND regexp_full_match(spend_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
  AND abs(spend) < 1e14
  AND list_bool_and([regexp_full_match(figure, '\s*[+-]?\d+\s*') FOR figure IN counts])
