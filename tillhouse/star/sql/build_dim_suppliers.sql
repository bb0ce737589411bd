SELECT
    supplier_key,
    supplier_name AS name,
    supplier_contact AS contact,
    supplier_email AS email,
    supplier_phone AS phone,
    supplier_address AS address,
    supplier_city AS city,
    supplier_country AS country
FROM {{clean_keyed_sales}}
QUALIFY row_number() OVER (
    PARTITION BY supplier_key
    ORDER BY
        supplier_name NULLS FIRST,
        supplier_contact NULLS FIRST,
        supplier_email NULLS FIRST,
        supplier_phone NULLS FIRST,
        supplier_address NULLS FIRST,
        supplier_city NULLS FIRST,
        supplier_country NULLS FIRST
) = 1
