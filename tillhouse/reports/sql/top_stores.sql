SELECT
    store_key, store_name, store_city, store_country, total_revenue, orders_count, store_sales_rank
FROM {{report_store_sales}}
WHERE store_sales_rank <= 5
