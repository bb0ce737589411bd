SELECT
    CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country AS store_country,
    city AS store_city,
    count(DISTINCT store_key) AS store_count,
    count(*) AS orders_count,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue,
    revenue / nullif((SELECT sum(sale_total_price) FROM fact_sales), 0) AS revenue_share
FROM fact_sales LEFT JOIN dim_stores USING (store_key)
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
