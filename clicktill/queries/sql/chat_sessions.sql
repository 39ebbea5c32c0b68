WITH marked AS (
    SELECT psid, sent_at, coalesce(epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (
        PARTITION BY psid ORDER BY sent_at)) >= 604800000000, true) AS opens
    FROM chat_messages WHERE direction = 'in' AND psid IS NOT NULL AND sent_at IS NOT NULL
), sessions AS (
    SELECT psid, session_no, min(sent_at) AS started_at, max(sent_at) AS ended_at,
           count(*) AS messages
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY psid ORDER BY sent_at)::INT AS session_no
          FROM marked)
    GROUP BY psid, session_no
)
SELECT s.*, r.ad_id, r.referred_at
FROM sessions s LEFT JOIN ad_referrals r
  ON r.psid = s.psid AND r.source = 'ADS' AND r.referred_at <= s.ended_at
 AND r.referred_at > s.started_at - INTERVAL 168 HOURS
QUALIFY row_number() OVER (
    PARTITION BY s.psid, s.session_no ORDER BY r.referred_at DESC, r.id DESC) = 1
