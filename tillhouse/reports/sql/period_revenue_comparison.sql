WITH lines AS (
    SELECT
        date,
        sale_total_price,
        unnest(['month', 'quarter', 'year']) AS grain,
        unnest([1, 3, 12]) AS months
    FROM fact_sales JOIN dim_dates USING (date_key)
),
periods AS (
    SELECT
        grain,
        months,
        date_trunc(grain, date)::DATE AS period_start,
        count(*) AS orders_count,
        coalesce(sum(sale_total_price), 0)::DOUBLE AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (months),
    previous.revenue AS previous_revenue,
    year_ago.revenue AS year_ago_revenue,
    this.revenue / nullif(previous.revenue, 0) AS previous_ratio,
    this.revenue / nullif(year_ago.revenue, 0) AS year_ago_ratio
FROM periods AS this
LEFT JOIN periods AS previous
    ON previous.grain = this.grain
    AND previous.period_start = this.period_start - to_months(this.months)
LEFT JOIN periods AS year_ago
    ON year_ago.grain = this.grain AND year_ago.period_start = this.period_start - INTERVAL 1 YEAR
