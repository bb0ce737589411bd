SELECT
    product_key,
    source_product_id,
    name AS product_name,
    category AS product_category,
    rating::DOUBLE AS rating,
    reviews::BIGINT AS reviews_count,
    coalesce(quantity, 0) AS total_quantity_sold,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    dense_rank() OVER (ORDER BY rating DESC NULLS LAST)::INTEGER AS highest_rating_rank,
    dense_rank() OVER (ORDER BY rating ASC NULLS LAST)::INTEGER AS lowest_rating_rank,
    dense_rank() OVER (ORDER BY reviews DESC NULLS LAST)::INTEGER AS reviews_rank,
    (SELECT correlation FROM {{rating_sales_correlation}} WHERE scope = 'all')
        AS rating_sales_correlation
FROM {{products_sold}}
