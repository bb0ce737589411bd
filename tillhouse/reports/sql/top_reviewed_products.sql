SELECT product_key, product_name, product_category, rating, reviews_count, reviews_rank
FROM {{report_product_quality}}
WHERE reviews_count IS NOT NULL AND reviews_rank <= 10
