FROM ad_referrals
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM ad_referrals)
           + row_number() OVER (ORDER BY received_at, payload_id, entry_pos, event_pos) AS id,
       psid, page_id, ad_id, ref, source, type, ctwa_clid, referred_at, received_at AS created_at
FROM {{received_referrals}}
