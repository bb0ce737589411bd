WITH mentions AS (
    SELECT
        unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS entity,
        unnest([customer_key, seller_key, product_key, store_key, supplier_key]) AS member_key,
        unnest([
            [
                sale_customer_id::VARCHAR, customer_first_name, customer_last_name, customer_email,
                customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
                customer_pet_breed, pet_category
            ],
            [
                sale_seller_id::VARCHAR, seller_first_name, seller_last_name, seller_email,
                seller_country, seller_postal_code
            ],
            [
                sale_product_id::VARCHAR, product_name, product_category, product_brand,
                product_material, product_color, product_size, pet_category
            ],
            [
                store_name, store_location, store_city, store_state, store_country, store_phone,
                store_email
            ],
            [
                supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
                supplier_city, supplier_country
            ]
        ]) AS member
    FROM {{clean_keyed_sales}}
),
member_keys AS (
    SELECT entity, member_key, count(DISTINCT member) AS members, count(*) AS lines
    FROM mentions
    GROUP BY ALL
)
SELECT
    entity,
    coalesce(sum(members), 0)::BIGINT AS member_count,
    count(member_key) AS key_count,
    count(*) FILTER (members > 1) AS colliding_keys,
    coalesce(sum(lines) FILTER (members > 1), 0)::BIGINT AS affected_lines,
    min(member_key) FILTER (members > 1) AS first_colliding_key
FROM unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS entities (entity)
LEFT JOIN member_keys USING (entity)
GROUP BY entity
