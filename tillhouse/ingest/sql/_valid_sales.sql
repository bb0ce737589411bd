-- Every valid data record, typed.
SELECT * EXCLUDE (nulled_fields) REPLACE (
    product_price::DECIMAL(10, 2) AS product_price,
    sale_total_price::DECIMAL(10, 2) AS sale_total_price,
    product_weight::DECIMAL(10, 2) AS product_weight
)
FROM {{typed_records}}
ANTI JOIN {{quarantine_csv_records}} USING (folder, file_name, record_no)
