-- The orders that have a phone and a time, with their local day and the phone's first ad.
SELECT phone, first_ad, coalesce(revenue, 0) AS revenue,
       (ordered_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS day
FROM pos_orders LEFT JOIN {{first_touch_by_phone}} USING (phone)
WHERE phone <> '' AND ordered_at IS NOT NULL
