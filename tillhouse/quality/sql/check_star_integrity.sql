WITH mentions AS (
    SELECT
        unnest([
            'dim_customers', 'dim_sellers', 'dim_products', 'dim_stores', 'dim_suppliers',
            'dim_dates'
        ]) AS table_name,
        unnest([customer_key, seller_key, product_key, store_key, supplier_key, date_key::VARCHAR])
            AS member_key,
        sale_total_price
    FROM fact_sales
),
used AS (
    SELECT table_name, member_key, count(*) AS lines, sum(sale_total_price) AS revenue
    FROM mentions
    GROUP BY ALL
),
matched AS (
    SELECT
        table_name,
        lines,
        revenue,
        stored.member_key IS NOT NULL AS is_member,
        used.member_key IS NOT NULL AS has_key
    FROM {{stored_members}} AS stored FULL JOIN used USING (table_name, member_key)
)
SELECT
    table_name AS dimension,
    count(*) FILTER (is_member) AS member_count,
    count(*) FILTER (is_member AND NOT has_key) AS unused_members,
    coalesce(sum(lines) FILTER (is_member), 0)::BIGINT AS matched_lines,
    coalesce(sum(lines) FILTER (NOT has_key), 0)::BIGINT AS null_key_lines,
    coalesce(sum(lines) FILTER (has_key AND NOT is_member), 0)::BIGINT AS orphan_lines,
    count(*) FILTER (has_key AND NOT is_member) AS orphan_keys,
    coalesce(sum(revenue) FILTER (has_key AND NOT is_member), 0)::DOUBLE AS orphan_revenue
FROM matched
GROUP BY table_name
