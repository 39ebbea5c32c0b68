-- The inbound messages that have a time, with their local day.
SELECT *, (sent_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS day
FROM chat_messages
WHERE direction = 'in' AND sent_at IS NOT NULL
