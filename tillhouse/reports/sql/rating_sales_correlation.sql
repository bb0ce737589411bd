SELECT
    CASE WHEN grouping(category) = 1 THEN 'all' ELSE 'category' END AS scope,
    category AS product_category,
    count(*) AS product_count,
    CASE
        WHEN count(DISTINCT rating) > 1 AND count(DISTINCT quantity) > 1 THEN corr(rating, quantity)
    END AS correlation
FROM {{products_sold}}
WHERE rating IS NOT NULL AND quantity IS NOT NULL
GROUP BY ROLLUP (category)
