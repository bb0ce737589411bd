-- The data records, whether their quoting is sound, and their fields as written.
SELECT
    *,
    regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)*') AS well_formed,
    regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1) AS fields
FROM csv_records
WHERE file_name LIKE '%.csv' AND record_no <> 0
