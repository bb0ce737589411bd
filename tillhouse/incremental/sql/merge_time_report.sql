WITH lines AS (
    SELECT date, sale_total_price, false AS is_new FROM fact_sales JOIN dim_dates USING (date_key)
    UNION ALL
    SELECT sale_date, sale_total_price, true FROM raw_sales WHERE sale_date IS NOT NULL
),
months AS (
    SELECT
        date_trunc('month', date)::DATE AS period_start,
        count(*) AS orders_count,
        count(*) FILTER (is_new) AS added_lines,
        count(sale_total_price) AS bills,
        sum(sale_total_price) AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT
    period_start,
    orders_count,
    added_lines,
    coalesce(revenue, 0)::DOUBLE AS total_revenue,
    coalesce(revenue::DOUBLE / bills, 0) AS average_order_value,
    lag(revenue) OVER (ORDER BY period_start)::DOUBLE AS previous_month_revenue,
    coalesce(sum(revenue) OVER (PARTITION BY year(period_start)), 0)::DOUBLE
        AS yearly_total_revenue,
    CASE added_lines WHEN 0 THEN 'kept' WHEN orders_count THEN 'inserted' ELSE 'updated' END
        AS action
FROM months
