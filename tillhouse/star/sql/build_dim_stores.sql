SELECT
    store_key,
    store_name AS name,
    store_location AS location,
    store_city AS city,
    store_state AS state,
    store_country AS country,
    store_phone AS phone,
    store_email AS email
FROM {{clean_keyed_sales}}
QUALIFY row_number() OVER (
    PARTITION BY store_key
    ORDER BY
        store_name NULLS FIRST,
        store_location NULLS FIRST,
        store_city NULLS FIRST,
        store_state NULLS FIRST,
        store_country NULLS FIRST,
        store_phone NULLS FIRST,
        store_email NULLS FIRST
) = 1
