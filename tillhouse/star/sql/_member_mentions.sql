-- For every wide row, the member of each dimension that it refers to.
UNPIVOT (
    SELECT
        customer_key AS dim_customers,
        seller_key AS dim_sellers,
        product_key AS dim_products,
        store_key AS dim_stores,
        supplier_key AS dim_suppliers,
        date_key::VARCHAR AS dim_dates
    FROM {{clean_keyed_sales}}
) ON COLUMNS(*) INTO NAME table_name VALUE member_key
