SELECT
    product_key, product_name, product_category,
    total_quantity_sold, total_revenue, product_sales_rank
FROM {{report_product_sales}}
WHERE product_sales_rank <= 10
