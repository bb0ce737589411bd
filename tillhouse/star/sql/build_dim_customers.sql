SELECT
    customer_key,
    sale_customer_id AS source_customer_id,
    customer_first_name AS first_name,
    customer_last_name AS last_name,
    customer_age AS age,
    customer_email AS email,
    customer_country AS country,
    customer_postal_code AS postal_code,
    customer_pet_type AS pet_type,
    customer_pet_name AS pet_name,
    customer_pet_breed AS pet_breed,
    pet_category
FROM {{clean_keyed_sales}}
QUALIFY row_number() OVER (
    PARTITION BY customer_key
    ORDER BY
        sale_customer_id NULLS FIRST,
        customer_first_name NULLS FIRST,
        customer_last_name NULLS FIRST,
        customer_email NULLS FIRST,
        customer_country NULLS FIRST,
        customer_postal_code NULLS FIRST,
        customer_pet_type NULLS FIRST,
        customer_pet_name NULLS FIRST,
        customer_pet_breed NULLS FIRST,
        pet_category NULLS FIRST,
        sale_date DESC NULLS LAST,
        customer_age DESC NULLS LAST
) = 1
