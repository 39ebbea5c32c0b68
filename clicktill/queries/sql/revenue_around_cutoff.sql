-- All columns of the customer value forecast but the learned forecast.
WITH timed AS (
    SELECT *, ordered_at < TIMESTAMPTZ '2026-05-20 00:00:00+00' AS is_past
    FROM pos_orders WHERE phone <> '' AND ordered_at < TIMESTAMPTZ '2026-06-19 00:00:00+00'
)
SELECT phone, count(*) FILTER (is_past) AS past_orders,
       coalesce(sum(revenue) FILTER (is_past), 0)::BIGINT AS past_revenue,
       coalesce(sum(revenue) FILTER (NOT is_past), 0)::BIGINT AS actual_revenue
FROM timed
GROUP BY phone
HAVING past_orders > 0
