SELECT
    grouping(year, category, country)::INTEGER AS rolled_up,
    year,
    category AS product_category,
    country AS store_country,
    count(*) AS orders_count,
    count(DISTINCT customer_key) AS customer_count,
    coalesce(sum(sale_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue
FROM fact_sales
LEFT JOIN dim_dates USING (date_key)
LEFT JOIN dim_products USING (product_key)
LEFT JOIN dim_stores USING (store_key)
GROUP BY CUBE (year, category, country)
HAVING count(*) > 0
