SELECT
    store_key,
    window_start,
    window_start + 28 AS window_end,
    count(*) AS orders_count,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue
FROM (
    SELECT store_key, sale_total_price, sale_date - unnest(range(28))::INTEGER AS window_start
    FROM {{clean_keyed_sales}}
)
WHERE isodow(window_start) = 1
GROUP BY store_key, window_start
