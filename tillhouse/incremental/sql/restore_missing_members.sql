WITH fact_mentions AS (
    SELECT
        unnest([
            'dim_customers', 'dim_sellers', 'dim_products', 'dim_stores', 'dim_suppliers',
            'dim_dates'
        ]) AS table_name,
        unnest([customer_key, seller_key, product_key, store_key, supplier_key, date_key::VARCHAR])
            AS member_key
    FROM fact_sales
),
orphans AS (
    SELECT table_name, member_key, count(*) AS line_count
    FROM fact_mentions ANTI JOIN {{stored_members}} USING (table_name, member_key)
    WHERE member_key IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT DISTINCT
        date_key,
        try(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100)) AS date
    FROM fact_sales
    WHERE date_key BETWEEN 10101 AND 99991231
),
restorable AS (
    SELECT table_name, member_key FROM {{member_mentions}} WHERE table_name != 'dim_dates'
    UNION
    SELECT 'dim_dates', days.date_key::VARCHAR
    FROM days ANTI JOIN dim_dates USING (date)
    WHERE date IS NOT NULL
)
SELECT table_name, member_key, line_count, restorable.member_key IS NOT NULL AS restored
FROM orphans LEFT JOIN restorable USING (table_name, member_key)
