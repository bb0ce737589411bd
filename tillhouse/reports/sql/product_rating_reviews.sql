SELECT
    product_key,
    count(*) AS line_count,
    count(product_rating) AS rated_lines,
    sum(product_rating)::DOUBLE / count(product_rating) AS avg_rating,
    min(product_rating)::DOUBLE AS min_rating,
    max(product_rating)::DOUBLE AS max_rating,
    max(product_reviews)::BIGINT AS reviews_count
FROM {{clean_keyed_sales}}
GROUP BY product_key
