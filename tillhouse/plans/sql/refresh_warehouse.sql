WITH raw_sales AS {{load_csv_folders}}
SELECT * FROM {{refreshed_tables}}
UNION ALL
SELECT 'load', 'raw_sales', count(*), coalesce(sum(sale_total_price), 0)::DOUBLE FROM raw_sales
