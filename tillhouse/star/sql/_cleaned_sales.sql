-- Wide rows whose text has lost its outer spaces and is null if nothing is left.
SELECT * REPLACE (
    nullif(trim(customer_first_name, ' '), '') AS customer_first_name,
    nullif(trim(customer_last_name, ' '), '') AS customer_last_name,
    nullif(trim(customer_email, ' '), '') AS customer_email,
    nullif(trim(customer_country, ' '), '') AS customer_country,
    nullif(trim(customer_postal_code, ' '), '') AS customer_postal_code,
    nullif(trim(customer_pet_type, ' '), '') AS customer_pet_type,
    nullif(trim(customer_pet_name, ' '), '') AS customer_pet_name,
    nullif(trim(customer_pet_breed, ' '), '') AS customer_pet_breed,
    nullif(trim(seller_first_name, ' '), '') AS seller_first_name,
    nullif(trim(seller_last_name, ' '), '') AS seller_last_name,
    nullif(trim(seller_email, ' '), '') AS seller_email,
    nullif(trim(seller_country, ' '), '') AS seller_country,
    nullif(trim(seller_postal_code, ' '), '') AS seller_postal_code,
    nullif(trim(product_name, ' '), '') AS product_name,
    nullif(trim(product_category, ' '), '') AS product_category,
    nullif(trim(store_name, ' '), '') AS store_name,
    nullif(trim(store_location, ' '), '') AS store_location,
    nullif(trim(store_city, ' '), '') AS store_city,
    nullif(trim(store_state, ' '), '') AS store_state,
    nullif(trim(store_country, ' '), '') AS store_country,
    nullif(trim(store_phone, ' '), '') AS store_phone,
    nullif(trim(store_email, ' '), '') AS store_email,
    nullif(trim(pet_category, ' '), '') AS pet_category,
    nullif(trim(product_color, ' '), '') AS product_color,
    nullif(trim(product_size, ' '), '') AS product_size,
    nullif(trim(product_brand, ' '), '') AS product_brand,
    nullif(trim(product_material, ' '), '') AS product_material,
    nullif(trim(product_description, ' '), '') AS product_description,
    nullif(trim(supplier_name, ' '), '') AS supplier_name,
    nullif(trim(supplier_contact, ' '), '') AS supplier_contact,
    nullif(trim(supplier_email, ' '), '') AS supplier_email,
    nullif(trim(supplier_phone, ' '), '') AS supplier_phone,
    nullif(trim(supplier_address, ' '), '') AS supplier_address,
    nullif(trim(supplier_city, ' '), '') AS supplier_city,
    nullif(trim(supplier_country, ' '), '') AS supplier_country
)
FROM raw_sales
