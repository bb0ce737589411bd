SELECT
    date_trunc('month', sale_date)::DATE AS period_start,
    count(*) AS orders_count,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS total_revenue,
    coalesce(sum(sale_quantity), 0)::BIGINT AS total_quantity_sold,
    coalesce(sum(sale_total_price)::DOUBLE / count(sale_total_price), 0) AS average_order_value
FROM raw_sales
WHERE sale_date IS NOT NULL
GROUP BY ALL
