SELECT DISTINCT * FROM {{cleaned_sales}}
