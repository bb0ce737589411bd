WITH rated AS (SELECT * FROM {{report_product_quality}} WHERE rating IS NOT NULL)
SELECT 'highest' AS extreme, product_key, product_name, rating, reviews_count, total_quantity_sold
FROM rated
WHERE highest_rating_rank = 1
UNION ALL
SELECT 'lowest', product_key, product_name, rating, reviews_count, total_quantity_sold
FROM rated
WHERE lowest_rating_rank = 1
