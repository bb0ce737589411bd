WITH lines AS (
    SELECT category, date, month, sale_total_price
    FROM fact_sales JOIN dim_dates USING (date_key) LEFT JOIN dim_products USING (product_key)
),
totals AS (
    SELECT category, month, coalesce(sum(sale_total_price), 0) AS amount FROM lines GROUP BY ALL
)
SELECT
    category AS product_category,
    month,
    trading_days,
    amount::DOUBLE AS revenue,
    revenue / trading_days AS daily_revenue,
    daily_revenue / (
        nullif(sum(amount) OVER (PARTITION BY category), 0)::DOUBLE
        / (SELECT count(DISTINCT date) FROM lines)
    ) AS seasonal_index
FROM totals
JOIN (SELECT month, count(DISTINCT date) AS trading_days FROM lines GROUP BY month) USING (month)
