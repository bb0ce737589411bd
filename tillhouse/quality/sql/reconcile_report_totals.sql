WITH lines AS (
    SELECT
        sale_total_price,
        product_category IS NOT NULL AS category,
        sale_date IS NOT NULL AS month,
        store_city IS NOT NULL AND store_country IS NOT NULL AS store_city,
        store_country IS NOT NULL AS store_country,
        supplier_country IS NOT NULL AS supplier_country
    FROM {{flatten_star}}
    UNION ALL BY NAME
    SELECT NULL AS sale_total_price
)
SELECT
    breakdown,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS fact_revenue,
    coalesce(sum(sale_total_price) FILTER (shown), 0)::DOUBLE AS shown_revenue,
    coalesce(sum(sale_total_price) FILTER (NOT shown), 0)::DOUBLE AS hidden_revenue,
    count(*) FILTER (NOT shown) AS hidden_lines
FROM lines
UNPIVOT INCLUDE NULLS (shown FOR breakdown IN (COLUMNS(* EXCLUDE (sale_total_price))))
GROUP BY breakdown
