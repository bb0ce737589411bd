SELECT
    date_trunc('month', sale_date)::DATE AS period_start,
    customer_country,
    dim_customers.customer_key IS NOT NULL AS is_known,
    count(*) AS orders_count,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue
FROM {{clean_keyed_sales}} LEFT JOIN dim_customers USING (customer_key)
GROUP BY ALL
