SELECT
    table_name,
    count(DISTINCT member_key) AS row_count,
    min(member_key) AS min_key,
    max(member_key) AS max_key
FROM {{member_mentions}}
WHERE table_name <> 'dim_dates'
GROUP BY table_name
UNION ALL
SELECT 'dim_dates', count(*), min(date_key)::VARCHAR, max(date_key)::VARCHAR
FROM {{build_dim_dates}}
UNION ALL
SELECT 'fact_sales', count(*), '1', count(*)::VARCHAR FROM raw_sales
