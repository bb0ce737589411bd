WITH customers AS (
    SELECT
        customer_key,
        (max(max(date)) OVER () - max(date))::INTEGER AS recency_days,
        count(DISTINCT date) AS purchase_days,
        coalesce(sum(sale_total_price), 0) AS amount,
        count(*) OVER () AS n
    FROM fact_sales JOIN dim_dates USING (date_key)
    GROUP BY customer_key
)
SELECT
    customer_key,
    recency_days,
    purchase_days,
    amount::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INTEGER AS revenue_score
FROM customers
