SELECT
    * REPLACE (
        product_price::DECIMAL(12, 2) AS product_price,
        sale_total_price::DECIMAL(12, 2) AS sale_total_price,
        product_weight::DECIMAL(12, 2) AS product_weight
    ),
    sha256(array_to_string([coalesce(part, '') FOR part IN [
        sale_customer_id::VARCHAR, customer_first_name, customer_last_name, customer_email,
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
        customer_pet_breed, pet_category
    ]], '||')) AS customer_key,
    sha256(array_to_string([coalesce(part, '') FOR part IN [
        sale_seller_id::VARCHAR, seller_first_name, seller_last_name, seller_email,
        seller_country, seller_postal_code
    ]], '||')) AS seller_key,
    sha256(array_to_string([coalesce(part, '') FOR part IN [
        sale_product_id::VARCHAR, product_name, product_category, product_brand,
        product_material, product_color, product_size, pet_category
    ]], '||')) AS product_key,
    sha256(array_to_string([coalesce(part, '') FOR part IN [
        store_name, store_location, store_city, store_state, store_country, store_phone,
        store_email
    ]], '||')) AS store_key,
    sha256(array_to_string([coalesce(part, '') FOR part IN [
        supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
        supplier_city, supplier_country
    ]], '||')) AS supplier_key,
    strftime(sale_date, '%Y%m%d')::BIGINT AS date_key
FROM {{cleaned_sales}}
