SELECT
    sale_key,
    dim_dates.date AS sale_date,
    weekday,
    dim_customers.email AS customer_email,
    dim_customers.country AS customer_country,
    dim_sellers.email AS seller_email,
    dim_products.name AS product_name,
    dim_products.category AS product_category,
    dim_products.brand AS product_brand,
    dim_stores.name AS store_name,
    dim_stores.city AS store_city,
    dim_stores.country AS store_country,
    dim_suppliers.name AS supplier_name,
    dim_suppliers.country AS supplier_country,
    sale_quantity,
    sale_total_price
FROM fact_sales
LEFT JOIN dim_dates USING (date_key)
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_sellers USING (seller_key)
LEFT JOIN dim_products USING (product_key)
LEFT JOIN dim_stores USING (store_key)
LEFT JOIN dim_suppliers USING (supplier_key)
