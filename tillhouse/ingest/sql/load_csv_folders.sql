SELECT * EXCLUDE (file_name, record_no)
FROM {{valid_sales}}
WHERE folder NOT IN (SELECT folder FROM {{quarantine_csv_records}})
