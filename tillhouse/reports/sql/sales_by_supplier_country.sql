SELECT
    country AS supplier_country,
    count(DISTINCT supplier_key) AS supplier_count,
    coalesce(sum(sale_quantity), 0)::BIGINT AS total_quantity_sold,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS total_revenue,
    total_revenue / nullif((SELECT sum(sale_total_price) FROM fact_sales), 0) AS revenue_share
FROM fact_sales LEFT JOIN dim_suppliers USING (supplier_key)
GROUP BY country
