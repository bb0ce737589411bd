SELECT
    product_key,
    source_product_id,
    name AS product_name,
    category AS product_category,
    pet_category,
    brand AS product_brand,
    coalesce(quantity, 0) AS total_quantity_sold,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    rating::DOUBLE AS avg_rating,
    reviews::BIGINT AS reviews_count,
    dense_rank() OVER (ORDER BY quantity DESC NULLS LAST, revenue DESC NULLS LAST)::INTEGER
        AS product_sales_rank,
    coalesce(sum(revenue) FILTER (category IS NOT NULL) OVER (PARTITION BY category), 0)::DOUBLE
        AS category_total_revenue
FROM {{products_sold}}
