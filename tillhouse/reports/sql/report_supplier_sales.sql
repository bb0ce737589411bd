SELECT
    supplier_key,
    name AS supplier_name,
    city AS supplier_city,
    country AS supplier_country,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    coalesce(quantity, 0) AS total_quantity_sold,
    average_product_price,
    dense_rank() OVER (ORDER BY revenue DESC NULLS LAST)::INTEGER AS supplier_sales_rank,
    coalesce(sum(revenue) FILTER (country IS NOT NULL) OVER (PARTITION BY country), 0)::DOUBLE
        AS country_revenue
FROM (
    SELECT
        supplier_key,
        sum(sale_total_price) AS revenue,
        sum(sale_quantity)::BIGINT AS quantity,
        sum(product_price)::DOUBLE / count(product_price) AS average_product_price
    FROM fact_sales
    GROUP BY supplier_key
)
LEFT JOIN dim_suppliers USING (supplier_key)
