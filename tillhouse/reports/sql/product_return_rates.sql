WITH products AS (
    SELECT
        product_key,
        coalesce(sum(sale_quantity) FILTER (sale_quantity > 0), 0)::BIGINT AS units_sold,
        coalesce(-sum(sale_quantity) FILTER (sale_quantity < 0), 0)::BIGINT AS units_returned,
        coalesce(-sum(sale_total_price) FILTER (sale_quantity < 0), 0)::DOUBLE AS refunded
    FROM fact_sales
    GROUP BY product_key
)
SELECT
    product_key,
    name AS product_name,
    rating::DOUBLE AS rating,
    units_sold,
    units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate,
    refunded
FROM products LEFT JOIN dim_products USING (product_key)
