SELECT
    supplier_key,
    count(*) AS product_count,
    count(price) AS priced_products,
    avg(price) AS average_price,
    min(price) AS min_price,
    max(price) AS max_price
FROM (
    SELECT supplier_key, product_key, sum(product_price)::DOUBLE / count(product_price) AS price
    FROM fact_sales
    GROUP BY ALL
)
GROUP BY supplier_key
