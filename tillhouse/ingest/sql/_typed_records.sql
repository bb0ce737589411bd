-- The data records that have 50 fields, with null for every value that can't be read.
SELECT
    folder,
    file_name,
    record_no,
    v[1]::BIGINT AS id,
    v[2] AS customer_first_name,
    v[3] AS customer_last_name,
    v[4]::INTEGER AS customer_age,
    v[5] AS customer_email,
    v[6] AS customer_country,
    v[7] AS customer_postal_code,
    v[8] AS customer_pet_type,
    v[9] AS customer_pet_name,
    v[10] AS customer_pet_breed,
    v[11] AS seller_first_name,
    v[12] AS seller_last_name,
    v[13] AS seller_email,
    v[14] AS seller_country,
    v[15] AS seller_postal_code,
    v[16] AS product_name,
    v[17] AS product_category,
    v[18]::DECIMAL(12, 2) AS product_price,
    v[19]::INTEGER AS product_quantity,
    v[20]::DATE AS sale_date,
    v[21]::BIGINT AS sale_customer_id,
    v[22]::BIGINT AS sale_seller_id,
    v[23]::BIGINT AS sale_product_id,
    v[24]::INTEGER AS sale_quantity,
    v[25]::DECIMAL(12, 2) AS sale_total_price,
    v[26] AS store_name,
    v[27] AS store_location,
    v[28] AS store_city,
    v[29] AS store_state,
    v[30] AS store_country,
    v[31] AS store_phone,
    v[32] AS store_email,
    v[33] AS pet_category,
    v[34]::DECIMAL(12, 2) AS product_weight,
    v[35] AS product_color,
    v[36] AS product_size,
    v[37] AS product_brand,
    v[38] AS product_material,
    v[39] AS product_description,
    v[40]::DECIMAL(3, 2) AS product_rating,
    v[41]::INTEGER AS product_reviews,
    v[42]::DATE AS product_release_date,
    v[43]::DATE AS product_expiry_date,
    v[44] AS supplier_name,
    v[45] AS supplier_contact,
    v[46] AS supplier_email,
    v[47] AS supplier_phone,
    v[48] AS supplier_address,
    v[49] AS supplier_city,
    v[50] AS supplier_country,
    nulled_fields
FROM (
    SELECT
        folder,
        file_name,
        record_no,
        list(value ORDER BY place) AS v,
        count(*) FILTER (trim(text, ' ') <> '' AND value IS NULL)::INTEGER AS nulled_fields
    FROM {{field_values}}
    GROUP BY ALL
)
