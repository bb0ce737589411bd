SELECT
    supplier_key, supplier_name, supplier_country,
    total_revenue, total_quantity_sold, supplier_sales_rank
FROM {{report_supplier_sales}}
WHERE supplier_sales_rank <= 5
