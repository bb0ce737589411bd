-- Each product with lines: its exact totals, null without values, and its dimension row.
SELECT *
FROM (
    SELECT product_key, sum(sale_quantity)::BIGINT AS quantity, sum(sale_total_price) AS revenue
    FROM fact_sales
    GROUP BY product_key
)
LEFT JOIN dim_products USING (product_key)
