-- One row per field of the records that have 50: its text, the value it spells, and whether it fits.
WITH written AS (
    SELECT folder, file_name, record_no, unnest(fields) AS field, unnest(range(1, 51)) AS place
    FROM {{split_records}}
    WHERE well_formed AND len(fields) = 50
),
unquoted AS (
    SELECT
        *,
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
            AS text,
        trim(text, ' ') AS bare,
        regexp_full_match(bare, '[+-]?[0-9]+') AS is_whole,
        regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
        regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND bare NOT LIKE '%0000%' AS is_date
    FROM written
),
spelled AS (
    SELECT
        *,
        CASE
            WHEN kind = 'text' THEN text
            WHEN kind = 'int' AND is_whole THEN try_cast(bare AS INTEGER)::VARCHAR
            WHEN kind = 'bigint' AND is_whole THEN try_cast(bare AS BIGINT)::VARCHAR
            WHEN kind = 'amount' AND is_number THEN try_cast(bare AS DECIMAL(12, 2))::VARCHAR
            WHEN kind = 'rating' AND is_number THEN try_cast(bare AS DECIMAL(3, 2))::VARCHAR
            WHEN kind = 'date' AND is_date
                THEN try_strptime(bare, ['%Y-%m-%d', '%m/%d/%Y'])::DATE::VARCHAR
        END AS value
    FROM unquoted JOIN {{wide_columns}} USING (place)
)
SELECT
    *,
    CASE
        WHEN text IS NULL THEN true
        WHEN value IS NULL THEN false
        WHEN kind = 'amount' THEN try_cast(value AS DECIMAL(10, 2)) IS NOT NULL
        ELSE max_length IS NULL OR length(text) <= max_length
    END AS fits
FROM spelled
