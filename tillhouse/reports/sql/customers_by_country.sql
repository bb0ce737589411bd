SELECT
    country AS customer_country,
    count(*) AS customer_count,
    count(DISTINCT source_customer_id) AS source_id_count,
    count(*) / sum(count(*)) OVER () AS customer_share
FROM dim_customers
GROUP BY country
