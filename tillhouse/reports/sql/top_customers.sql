SELECT
    customer_key, customer_full_name, customer_country,
    total_purchase_amount, orders_count, customer_sales_rank
FROM {{report_customer_sales}}
WHERE customer_sales_rank <= 10
