WITH ends AS (
    SELECT
        unnest(['BOUGHT', 'SOLD_AT']) AS relationship,
        unnest(['customer:' || customer_key, 'product:' || product_key]) AS source_node,
        unnest(['product:' || product_key, 'store:' || store_key]) AS target_node,
        sale_quantity,
        sale_total_price
    FROM fact_sales
)
SELECT
    relationship,
    source_node,
    target_node,
    count(*) AS line_count,
    coalesce(sum(sale_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue
FROM ends
GROUP BY ALL
