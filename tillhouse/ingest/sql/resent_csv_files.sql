WITH records AS (
    SELECT
        folder,
        file_name,
        count(*) OVER (PARTITION BY folder, file_name) AS data_records,
        first_value(folder) OVER copies AS original_folder,
        first_value(file_name) OVER copies AS original_file_name
    FROM csv_records
    WHERE ends_with(file_name, '.csv') AND record_no != 0
    WINDOW copies AS (PARTITION BY record_text ORDER BY arrived_at, folder, file_name)
),
repeats AS (
    SELECT *, count(*) AS shared
    FROM records
    WHERE (folder, file_name) != (original_folder, original_file_name)
    GROUP BY ALL
)
SELECT
    folder,
    file_name,
    data_records,
    sum(shared) OVER (PARTITION BY folder, file_name)::BIGINT AS repeated_records,
    original_folder,
    original_file_name
FROM repeats
QUALIFY
    2 * repeated_records >= data_records
    AND row_number() OVER (
        PARTITION BY folder, file_name ORDER BY shared DESC, original_folder, original_file_name
    ) = 1
