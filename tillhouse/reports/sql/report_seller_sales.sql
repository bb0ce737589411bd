SELECT
    seller_key,
    concat_ws(' ', first_name, last_name) AS seller_full_name,
    country AS seller_country,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    orders_count,
    customer_count,
    coalesce(revenue::DOUBLE / bills, 0) AS average_order_value,
    dense_rank() OVER (ORDER BY revenue DESC NULLS LAST)::INTEGER AS seller_sales_rank,
    dense_rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST)::INTEGER
        AS country_rank
FROM (
    SELECT
        seller_key,
        sum(sale_total_price) AS revenue,
        count(sale_total_price) AS bills,
        count(*) AS orders_count,
        count(DISTINCT customer_key) AS customer_count
    FROM fact_sales
    GROUP BY seller_key
)
LEFT JOIN dim_sellers USING (seller_key)
