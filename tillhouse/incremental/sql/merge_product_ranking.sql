WITH lines AS (
    SELECT product_key, sale_quantity, sale_total_price, false AS is_new FROM fact_sales
    UNION ALL
    SELECT product_key, sale_quantity, sale_total_price, true FROM {{clean_keyed_sales}}
),
merged AS (
    SELECT
        product_key,
        count(*) FILTER (is_new) AS added_lines,
        coalesce(sum(sale_quantity), 0)::BIGINT AS total_quantity_sold,
        coalesce(sum(sale_total_price), 0)::DOUBLE AS total_revenue,
        dense_rank() OVER (
            ORDER BY sum(sale_quantity) DESC NULLS LAST, sum(sale_total_price) DESC NULLS LAST
        )::INTEGER AS product_sales_rank
    FROM lines
    GROUP BY product_key
)
SELECT *, previous_rank - product_sales_rank AS places_gained
FROM merged
LEFT JOIN (SELECT product_key, product_sales_rank AS previous_rank FROM {{report_product_sales}})
    USING (product_key)
