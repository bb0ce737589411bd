SELECT
    row_number() OVER (
        ORDER BY
            id NULLS FIRST,
            sale_date NULLS FIRST,
            sale_customer_id NULLS FIRST,
            sale_seller_id NULLS FIRST,
            sale_product_id NULLS FIRST,
            sale_quantity NULLS FIRST,
            sale_total_price NULLS FIRST,
            customer_key, seller_key, product_key, store_key, supplier_key,
            product_price NULLS FIRST
    ) AS sale_key,
    id AS source_row_id,
    date_key,
    customer_key, seller_key, product_key, store_key, supplier_key,
    sale_customer_id, sale_seller_id, sale_product_id,
    sale_quantity, sale_total_price, product_price
FROM {{clean_keyed_sales}}
