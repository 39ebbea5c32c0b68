WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY phone))::DATE AS cohort_month,
           if(first_ad IS NULL, 'organic', 'ads') AS channel
    FROM {{acquired_orders}}
), sizes AS (
    SELECT cohort_month, channel, count(DISTINCT phone) AS cohort_size FROM placed GROUP BY ALL
), cells AS (
    SELECT cohort_month, channel, date_diff('month', cohort_month, day)::INT AS month_offset,
           cohort_size, count(DISTINCT phone) AS buyers, sum(revenue)::BIGINT AS revenue
    FROM placed JOIN sizes USING (cohort_month, channel) GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month, channel ORDER BY month_offset)::BIGINT
              AS cumulative_revenue
FROM cells
