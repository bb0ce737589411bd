-- The size and revenue of the thirteen tables that a refresh builds from the wide table.
WITH sizes AS (
    SELECT
        count(*) AS fact_sales,
        count(DISTINCT customer_key) AS dim_customers,
        count(DISTINCT seller_key) AS dim_sellers,
        count(DISTINCT product_key) AS dim_products,
        count(DISTINCT store_key) AS dim_stores,
        count(DISTINCT supplier_key) AS dim_suppliers,
        count(DISTINCT date_key) AS dim_dates,
        dim_products AS report_product_sales,
        dim_products AS report_product_quality,
        dim_customers AS report_customer_sales,
        dim_stores AS report_store_sales,
        dim_suppliers AS report_supplier_sales,
        count(DISTINCT date_key // 100) AS report_time_sales,
        coalesce(sum(sale_total_price), 0)::DOUBLE AS all_revenue,
        coalesce(sum(sale_total_price) FILTER (date_key IS NOT NULL), 0)::DOUBLE AS dated_revenue
    FROM {{clean_keyed_sales}}
)
SELECT
    CASE WHEN table_name LIKE 'report%' THEN 'reports' ELSE 'star' END AS stage,
    table_name,
    row_count,
    CASE
        WHEN table_name = 'report_time_sales' THEN dated_revenue
        WHEN table_name NOT LIKE 'dim%' THEN all_revenue
    END AS revenue
FROM (
    UNPIVOT sizes ON COLUMNS(* EXCLUDE (all_revenue, dated_revenue))
    INTO NAME table_name VALUE row_count
)
