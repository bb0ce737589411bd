SELECT * FROM fact_sales
UNION ALL
SELECT * REPLACE (sale_key + (SELECT coalesce(max(sale_key), 0) FROM fact_sales) AS sale_key)
FROM {{build_fact_sales}}
