WITH lines AS (
    SELECT
        customer_key,
        date,
        sale_total_price,
        date_trunc('month', min(date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_sales JOIN dim_dates USING (date_key)
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_key) AS active_customers,
    count(DISTINCT customer_key) / cohort_size AS retention,
    coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
