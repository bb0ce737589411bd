-- The key of every row of the six stored dimensions, and one null per dimension.
SELECT 'dim_customers' AS table_name, customer_key AS member_key FROM dim_customers
UNION ALL SELECT 'dim_sellers', seller_key FROM dim_sellers
UNION ALL SELECT 'dim_products', product_key FROM dim_products
UNION ALL SELECT 'dim_stores', store_key FROM dim_stores
UNION ALL SELECT 'dim_suppliers', supplier_key FROM dim_suppliers
UNION ALL SELECT 'dim_dates', date_key::VARCHAR FROM dim_dates
UNION ALL SELECT
    unnest([
        'dim_customers', 'dim_sellers', 'dim_products', 'dim_stores', 'dim_suppliers', 'dim_dates'
    ]),
    NULL
