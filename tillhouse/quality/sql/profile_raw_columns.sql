WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
),
described AS (
    SELECT
        *,
        kind = 'text' AS is_text,
        CASE
            WHEN kind = 'date' THEN try_cast(value AS DATE) - DATE '1970-01-01'
            WHEN kind <> 'text' THEN try_cast(value AS DECIMAL(38, 2))
        END AS magnitude
    FROM {{wide_columns}} LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    (SELECT count(*) FROM raw_sales) AS row_count,
    (SELECT count(*) FROM raw_sales) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
    CASE
        WHEN is_text
        THEN count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% '))
    END AS padded_count,
    CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length,
    arg_min(value, magnitude) AS min_value,
    arg_max(value, magnitude) AS max_value
FROM described
GROUP BY column_name, is_text
