WITH months AS (
    SELECT
        year,
        month,
        sum(sale_total_price) AS revenue,
        sum(sale_quantity)::BIGINT AS quantity,
        count(sale_total_price) AS bills,
        count(*) AS orders_count
    FROM fact_sales JOIN dim_dates USING (date_key)
    GROUP BY year, month
)
SELECT
    make_date(year, month, 1) AS period_start,
    year,
    month,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    coalesce(quantity, 0) AS total_quantity_sold,
    orders_count,
    coalesce(revenue::DOUBLE / bills, 0) AS average_order_value,
    lag(revenue) OVER (ORDER BY year, month)::DOUBLE AS previous_month_revenue,
    (revenue - lag(revenue) OVER (ORDER BY year, month))::DOUBLE AS revenue_delta,
    coalesce(sum(revenue) OVER (PARTITION BY year), 0)::DOUBLE AS yearly_total_revenue
FROM months
