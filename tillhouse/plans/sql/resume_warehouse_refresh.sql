SELECT table_name, row_count, CASE stage WHEN 'star' THEN 1 ELSE 2 END AS written_by_run, revenue
FROM {{refreshed_tables}}
