SELECT
    id, sale_date, sale_customer_id, sale_product_id, store_name, sale_total_price,
    copies,
    (sale_total_price * (copies - 1))::DOUBLE AS excess_revenue
FROM (SELECT *, count(*) AS copies FROM {{cleaned_sales}} GROUP BY ALL)
WHERE copies > 1
