SELECT
    store_key,
    count(sale_total_price) AS bill_count,
    sum(sale_total_price)::DOUBLE / count(sale_total_price) AS average_bill,
    round(quantile_cont(sale_total_price::DOUBLE, 0.5), 3) AS median_bill,
    round(quantile_cont(sale_total_price::DOUBLE, 0.9), 3) AS p90_bill
FROM fact_sales
GROUP BY store_key
