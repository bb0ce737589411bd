SELECT
    customer_key,
    date AS visit_date,
    (row_number() OVER history)::INTEGER AS visit_no,
    (date - lag(date) OVER history)::INTEGER AS gap_days,
    count(*) AS line_count,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue,
    coalesce(sum(sum(sale_total_price)) OVER history, 0)::DOUBLE AS revenue_to_date
FROM fact_sales JOIN dim_dates USING (date_key)
GROUP BY customer_key, date
WINDOW history AS (PARTITION BY customer_key ORDER BY date)
