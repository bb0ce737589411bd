WITH raw_sales AS {{typed_records}}
SELECT * FROM {{cleaned_sales}}
