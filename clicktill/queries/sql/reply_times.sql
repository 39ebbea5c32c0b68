WITH turns AS (
    SELECT *, if(direction = 'in', psid, recipient_id) AS contact FROM {{first_deliveries}}
), waits AS (
    SELECT page_id, sent_at,
           (epoch_us(min(if(direction = 'out', sent_at, NULL)) OVER (
                chat ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) - epoch_us(sent_at)) / 1e6
               AS seconds
    FROM turns WHERE contact IS NOT NULL
    WINDOW chat AS (PARTITION BY page_id, contact ORDER BY sent_at, direction, message_id)
    QUALIFY direction = 'in' AND lag(direction, 1, 'out') OVER chat = 'out'
)
SELECT page_id, (sent_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS day, count(*) AS waits,
       count(seconds) AS answered, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM waits
GROUP BY ALL
