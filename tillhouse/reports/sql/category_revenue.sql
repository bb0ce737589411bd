SELECT
    category AS product_category,
    count(DISTINCT product_key) AS product_count,
    coalesce(sum(sale_quantity), 0)::BIGINT AS total_quantity_sold,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS total_revenue,
    total_revenue / nullif((SELECT sum(sale_total_price) FROM fact_sales), 0) AS revenue_share
FROM fact_sales LEFT JOIN dim_products USING (product_key)
GROUP BY category
