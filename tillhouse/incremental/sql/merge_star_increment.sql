SELECT
    table_name,
    count(stored.member_key) AS rows_before,
    count(offered.member_key) FILTER (stored.member_key IS NULL) AS rows_inserted,
    rows_before + rows_inserted AS rows_after,
    count(offered.member_key) - rows_inserted AS keys_matched
FROM {{stored_members}} AS stored
FULL JOIN (SELECT DISTINCT * FROM {{member_mentions}}) AS offered USING (table_name, member_key)
GROUP BY ALL
UNION ALL
SELECT 'fact_sales', stored, added, stored + added, 0
FROM (
    SELECT (SELECT count(*) FROM fact_sales) AS stored, (SELECT count(*) FROM raw_sales) AS added
)
