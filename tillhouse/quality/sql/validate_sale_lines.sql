WITH verdicts AS (
    SELECT
        sale_total_price,
        sale_date IS NULL AS missing_date,
        sale_total_price IS NULL AS missing_amount,
        sale_quantity IS NULL AS missing_quantity,
        sale_quantity <= 0 AS quantity_not_positive,
        sale_total_price <> sale_quantity * product_price::DECIMAL(24, 2) AS total_mismatch,
        sale_date < product_release_date AS before_release,
        sale_date > product_expiry_date AS after_expiry
    FROM raw_sales
    UNION ALL BY NAME
    SELECT NULL AS sale_total_price
)
SELECT
    rule,
    count(fails) AS checked_rows,
    count(*) FILTER (fails) AS failed_rows,
    coalesce(sum(sale_total_price) FILTER (fails), 0)::DOUBLE AS failed_revenue
FROM verdicts
UNPIVOT INCLUDE NULLS (fails FOR rule IN (COLUMNS(* EXCLUDE (sale_total_price))))
GROUP BY rule
