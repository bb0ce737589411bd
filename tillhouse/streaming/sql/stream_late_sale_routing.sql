WITH sales AS (
    SELECT sale_date, sale_total_price, arrived_at::DATE - sale_date AS delay
    FROM {{valid_sales}} JOIN csv_records USING (folder, file_name, record_no)
    WHERE sale_date IS NOT NULL
)
SELECT
    sale_date,
    count(*) FILTER (delay <= 30) AS timely_lines,
    coalesce(sum(sale_total_price) FILTER (delay <= 30), 0)::DOUBLE AS timely_revenue,
    count(*) FILTER (delay > 30) AS late_lines,
    coalesce(sum(sale_total_price) FILTER (delay > 30), 0)::DOUBLE AS late_revenue,
    max(delay)::INTEGER AS max_delay_days
FROM sales
GROUP BY sale_date
