WITH days AS (
    SELECT product_key, sale_date, max(product_price) AS price, count(*) AS lines
    FROM {{clean_keyed_sales}}
    WHERE sale_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_key ORDER BY sale_date)
            - row_number() OVER (PARTITION BY product_key, price ORDER BY sale_date) AS island
    FROM days
),
periods AS (
    SELECT product_key, price, min(sale_date) AS valid_from, sum(lines)::BIGINT AS line_count
    FROM islands
    GROUP BY product_key, price, island
)
SELECT
    product_key,
    (row_number() OVER in_order)::INTEGER AS version,
    price,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    line_count
FROM periods
WINDOW in_order AS (PARTITION BY product_key ORDER BY valid_from)
