SELECT
    store_key,
    name AS store_name,
    city AS store_city,
    state AS store_state,
    country AS store_country,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    orders_count,
    coalesce(revenue::DOUBLE / bills, 0) AS average_order_value,
    dense_rank() OVER (ORDER BY revenue DESC NULLS LAST)::INTEGER AS store_sales_rank,
    coalesce(
        sum(revenue) FILTER (city IS NOT NULL AND country IS NOT NULL)
            OVER (PARTITION BY country, city),
        0
    )::DOUBLE AS city_revenue,
    coalesce(sum(revenue) FILTER (country IS NOT NULL) OVER (PARTITION BY country), 0)::DOUBLE
        AS country_revenue
FROM (
    SELECT
        store_key,
        sum(sale_total_price) AS revenue,
        count(sale_total_price) AS bills,
        count(*) AS orders_count
    FROM fact_sales
    GROUP BY store_key
)
LEFT JOIN dim_stores USING (store_key)
