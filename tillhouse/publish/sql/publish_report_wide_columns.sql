SELECT
    report AS table_name,
    coalesce(group_value, '(none)') AS partition_key,
    coalesce(report_rank, month) AS clustering_value,
    row_id AS row_key,
    row_number() OVER (PARTITION BY report, partition_key ORDER BY clustering_value, row_id)
        AS position
FROM {{report_rows}}
