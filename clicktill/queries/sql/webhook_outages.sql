WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end
    FROM chat_payloads
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM chat_payloads
        WHERE received_at >= gap_end AND received_at < gap_end + INTERVAL 1 MINUTE)
           AS backlog_payloads
FROM gaps
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
