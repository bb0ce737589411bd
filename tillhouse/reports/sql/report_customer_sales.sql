SELECT
    customer_key,
    source_customer_id,
    concat_ws(' ', first_name, last_name) AS customer_full_name,
    country AS customer_country,
    coalesce(revenue, 0)::DOUBLE AS total_purchase_amount,
    orders_count,
    coalesce(revenue::DOUBLE / bills, 0) AS average_order_value,
    dense_rank() OVER (ORDER BY revenue DESC NULLS LAST)::INTEGER AS customer_sales_rank,
    coalesce(residents, 0) AS country_customer_count
FROM (
    SELECT
        customer_key,
        sum(sale_total_price) AS revenue,
        count(sale_total_price) AS bills,
        count(*) AS orders_count
    FROM fact_sales
    GROUP BY customer_key
)
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN (SELECT country, count(*) AS residents FROM dim_customers GROUP BY country) USING (country)
