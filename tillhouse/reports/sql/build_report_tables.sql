SELECT
    report AS table_name,
    count(row_id) AS row_count,
    coalesce(sum(revenue::DECIMAL(28, 2)), 0)::DOUBLE AS revenue,
    max(report_rank) AS last_rank
FROM unnest([
    'report_product_sales', 'report_customer_sales', 'report_time_sales',
    'report_store_sales', 'report_supplier_sales', 'report_product_quality'
]) AS reports (report)
LEFT JOIN {{report_rows}} USING (report)
GROUP BY report
