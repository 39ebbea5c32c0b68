WITH costs AS (
    SELECT ad_id, sum(spend)::BIGINT AS cost, min(date) FILTER (spend > 0) AS first_spend_date
    FROM ad_spend GROUP BY ad_id HAVING cost > 0
), running AS (
    SELECT *, sum(revenue) OVER (PARTITION BY first_ad ORDER BY day) AS by_end_of_day
    FROM {{acquired_orders}}
)
SELECT ad_id, cost AS spend, first_spend_date, coalesce(sum(revenue), 0)::BIGINT AS revenue,
       min(day) FILTER (by_end_of_day >= cost) AS payback_date,
       (payback_date - first_spend_date)::INT AS days_to_payback
FROM costs LEFT JOIN running ON first_ad = ad_id
GROUP BY 1, 2, 3
