WITH earning AS (
    SELECT product_key, sum(sale_total_price) AS amount
    FROM fact_sales
    GROUP BY product_key
    HAVING amount > 0
),
accumulated AS (
    SELECT
        *,
        row_number() OVER best_first AS position,
        sum(amount) OVER best_first AS so_far,
        sum(amount) OVER () AS total
    FROM earning
    WINDOW best_first AS (ORDER BY amount DESC, product_key)
)
SELECT
    product_key,
    amount::DOUBLE AS revenue,
    position,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - amount < 0.8 * total THEN 'A'
        WHEN so_far - amount < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM accumulated
