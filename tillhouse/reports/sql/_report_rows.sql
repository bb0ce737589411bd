-- The rows of all six reports, reduced to the columns that they have in common.
SELECT
    'report_product_sales' AS report,
    product_key AS row_id,
    product_sales_rank AS report_rank,
    NULL::INTEGER AS month,
    'category' AS group_kind,
    product_category AS group_value,
    total_revenue AS revenue
FROM {{report_product_sales}}
UNION ALL
SELECT
    'report_customer_sales', customer_key, customer_sales_rank, NULL,
    'country', customer_country, total_purchase_amount
FROM {{report_customer_sales}}
UNION ALL
SELECT 'report_time_sales', period_start::VARCHAR, NULL, month, 'year', year::VARCHAR, total_revenue
FROM {{report_time_sales}}
UNION ALL
SELECT
    'report_store_sales', store_key, store_sales_rank, NULL, 'country', store_country, total_revenue
FROM {{report_store_sales}}
UNION ALL
SELECT
    'report_supplier_sales', supplier_key, supplier_sales_rank, NULL,
    'country', supplier_country, total_revenue
FROM {{report_supplier_sales}}
UNION ALL
SELECT
    'report_product_quality', product_key, highest_rating_rank, NULL,
    'category', product_category, total_revenue
FROM {{report_product_quality}}
