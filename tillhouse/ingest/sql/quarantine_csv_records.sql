WITH misfits AS (
    SELECT folder, file_name, record_no, arg_min(column_name, place) AS column_name
    FROM {{field_values}}
    WHERE NOT fits
    GROUP BY ALL
)
SELECT
    folder,
    file_name,
    record_no,
    record_text,
    CASE
        WHEN NOT well_formed THEN 'quoting'
        WHEN len(fields) <> 50 THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'value'
    END AS reason,
    column_name
FROM {{split_records}}
LEFT JOIN misfits USING (folder, file_name, record_no)
WHERE reason IS NOT NULL
