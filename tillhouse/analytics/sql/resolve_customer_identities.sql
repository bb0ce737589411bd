WITH RECURSIVE folded AS (
    SELECT
        customer_key,
        source_customer_id,
        nullif(
            translate(
                trim(COLUMNS('^(email|last_name)$'), ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ),
            ''
        ) AS '\1'
    FROM dim_customers
),
links AS (
    SELECT a.customer_key, b.customer_key AS linked FROM folded AS a JOIN folded AS b USING (email)
    UNION
    SELECT a.customer_key, b.customer_key
    FROM folded AS a JOIN folded AS b USING (source_customer_id, last_name)
),
reached AS (
    SELECT customer_key AS origin, customer_key FROM dim_customers
    UNION
    SELECT origin, linked FROM reached JOIN links USING (customer_key)
)
SELECT origin AS customer_key, min(reached.customer_key) AS person_key, count(*) AS person_rows
FROM reached
GROUP BY origin
