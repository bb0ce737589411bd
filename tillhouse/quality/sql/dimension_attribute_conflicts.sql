WITH cells AS (
    SELECT *
    FROM (
        SELECT customer_key, product_key, COLUMNS([
            'customer_age', 'product_price', 'product_quantity', 'product_weight',
            'product_description', 'product_rating', 'product_reviews',
            'product_release_date', 'product_expiry_date'
        ])::VARCHAR
        FROM {{clean_keyed_sales}}
    )
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (customer_key, product_key))))
)
SELECT
    split_part(attribute, '_', 1) AS entity,
    CASE WHEN attribute LIKE 'customer%' THEN customer_key ELSE product_key END AS member_key,
    attribute,
    count(DISTINCT [value]) AS value_count,
    count(*) AS line_count,
    count(*) - count(value) AS null_lines
FROM cells
GROUP BY ALL
HAVING value_count > 1
