WITH days AS (
    SELECT store_key, date, coalesce(sum(sale_total_price), 0) AS amount
    FROM fact_sales JOIN dim_dates USING (date_key)
    GROUP BY ALL
)
SELECT
    store_key,
    date AS sale_date,
    amount::DOUBLE AS revenue,
    sum(amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS revenue_7d,
    sum(amount) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS revenue_28d,
    sum(amount) OVER (PARTITION BY store_key, year(date) ORDER BY date)::DOUBLE
        AS revenue_year_to_date
FROM days
WINDOW by_day AS (PARTITION BY store_key ORDER BY date)
