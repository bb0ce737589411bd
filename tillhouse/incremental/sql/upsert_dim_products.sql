WITH newest AS (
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
            sale_date DESC NULLS LAST,
            sale_product_id DESC NULLS LAST,
            product_name DESC NULLS LAST,
            product_category DESC NULLS LAST,
            pet_category DESC NULLS LAST,
            product_price DESC NULLS LAST,
            product_quantity DESC NULLS LAST,
            product_weight DESC NULLS LAST,
            product_color DESC NULLS LAST,
            product_size DESC NULLS LAST,
            product_brand DESC NULLS LAST,
            product_material DESC NULLS LAST,
            product_description DESC NULLS LAST,
            product_rating DESC NULLS LAST,
            product_reviews DESC NULLS LAST,
            product_release_date DESC NULLS LAST,
            product_expiry_date DESC NULLS LAST
    ) = 1
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM dim_products)
SELECT
    *,
    CASE WHEN product_key IN (SELECT product_key FROM dim_products) THEN 'updated' ELSE 'inserted' END
        AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM dim_products ANTI JOIN changed USING (product_key)
