SELECT
    make_date(year, month, 1) AS period_start,
    category AS product_category,
    product_key,
    coalesce(sum(sale_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue,
    dense_rank() OVER (
        PARTITION BY year, month, category
        ORDER BY sum(sale_quantity) DESC NULLS LAST, sum(sale_total_price) DESC NULLS LAST
    )::INTEGER AS category_rank
FROM fact_sales JOIN dim_dates USING (date_key) LEFT JOIN dim_products USING (product_key)
GROUP BY year, month, category, product_key
QUALIFY category_rank <= 3
