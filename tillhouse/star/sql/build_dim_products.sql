SELECT
    product_key,
    sale_product_id AS source_product_id,
    product_name AS name,
    product_category AS category,
    pet_category,
    product_price AS price,
    product_quantity AS stock_quantity,
    product_weight AS weight,
    product_color AS color,
    product_size AS size,
    product_brand AS brand,
    product_material AS material,
    product_description AS description,
    product_rating AS rating,
    product_reviews AS reviews,
    product_release_date AS release_date,
    product_expiry_date AS expiry_date
FROM {{clean_keyed_sales}}
QUALIFY row_number() OVER (
    PARTITION BY product_key
    ORDER BY
        sale_product_id NULLS FIRST,
        product_name NULLS FIRST,
        product_category NULLS FIRST,
        product_brand NULLS FIRST,
        product_material NULLS FIRST,
        product_color NULLS FIRST,
        product_size NULLS FIRST,
        pet_category NULLS FIRST,
        sale_date DESC NULLS LAST,
        product_price DESC NULLS LAST,
        product_quantity DESC NULLS LAST,
        product_weight DESC NULLS LAST,
        product_description DESC NULLS LAST,
        product_rating DESC NULLS LAST,
        product_reviews DESC NULLS LAST,
        product_release_date DESC NULLS LAST,
        product_expiry_date DESC NULLS LAST
) = 1
