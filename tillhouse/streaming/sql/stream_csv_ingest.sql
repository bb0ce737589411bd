SELECT
    folder,
    file_name,
    count(*) - count(reason) AS loaded_rows,
    count(reason) AS rejected_rows,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue,
    max(sale_date) AS last_sale_date
FROM (SELECT * FROM {{valid_sales}} UNION ALL BY NAME SELECT * FROM {{quarantine_csv_records}})
GROUP BY folder, file_name
