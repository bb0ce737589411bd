SELECT
    seller_key,
    sale_seller_id AS source_seller_id,
    seller_first_name AS first_name,
    seller_last_name AS last_name,
    seller_email AS email,
    seller_country AS country,
    seller_postal_code AS postal_code
FROM {{clean_keyed_sales}}
QUALIFY row_number() OVER (
    PARTITION BY seller_key
    ORDER BY
        sale_seller_id NULLS FIRST,
        seller_first_name NULLS FIRST,
        seller_last_name NULLS FIRST,
        seller_email NULLS FIRST,
        seller_country NULLS FIRST,
        seller_postal_code NULLS FIRST
) = 1
