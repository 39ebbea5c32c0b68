-- Every delivery of a referral that can be stored.
SELECT payload_id, entry_pos, event_pos, psid, page_id, referral->>'ad_id' AS ad_id,
       referral->>'ref' AS ref, referral->>'source' AS source, referral->>'type' AS type,
       referral->>'ctwa_clid' AS ctwa_clid, event_at AS referred_at, received_at, platform
FROM {{raw_chat_events}}
WHERE psid IS NOT NULL AND page_id IS NOT NULL
  AND ((referral->'ad_id')::VARCHAR NOT IN {{empty_json}}
       OR (referral->'ref')::VARCHAR NOT IN {{empty_json}})
