WITH header AS (SELECT string_agg(column_name, ',' ORDER BY place) AS line FROM {{wide_columns}}),
figures AS (
    SELECT
        folder,
        file_name,
        bool_or(
            record_no = 0
            AND regexp_replace(records.record_text, '^\x{FEFF}', '') = (SELECT line FROM header)
        ) AS header_ok,
        count(*) FILTER (record_no <> 0) AS data_records,
        count(reason) AS invalid_records,
        min(record_no) FILTER (reason IS NOT NULL) AS first_invalid_record
    FROM csv_records AS records
    LEFT JOIN {{quarantine_csv_records}} USING (folder, file_name, record_no)
    WHERE file_name LIKE '%.csv'
    GROUP BY folder, file_name
)
SELECT
    *,
    CASE
        WHEN NOT bool_or(is_csv) OVER (PARTITION BY folder) THEN 'no_files'
        WHEN sum(invalid_records) OVER (PARTITION BY folder) > 0 THEN 'rejected'
        ELSE 'loadable'
    END AS folder_status
FROM (SELECT DISTINCT folder, file_name, file_name LIKE '%.csv' AS is_csv FROM csv_records)
LEFT JOIN figures USING (folder, file_name)
