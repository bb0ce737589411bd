WITH selling_days AS (
    SELECT DISTINCT store_key, date FROM fact_sales JOIN dim_dates USING (date_key)
),
traded AS (
    SELECT
        date,
        count(*) OVER (
            ORDER BY date RANGE BETWEEN INTERVAL 15 DAYS PRECEDING AND INTERVAL 15 DAYS FOLLOWING
        ) AS trade
    FROM selling_days
),
trading_days AS (
    SELECT DISTINCT date, dense_rank() OVER (ORDER BY date) AS day_no
    FROM traded
    WHERE trade >= 0.1::DOUBLE * (SELECT avg(trade) FROM traded)
),
steps AS (
    SELECT
        store_key,
        day_no,
        lead(day_no) OVER (PARTITION BY store_key ORDER BY day_no) - day_no AS closed_step,
        coalesce(closed_step, (SELECT count(*) FROM trading_days) + 1 - day_no) AS step
    FROM selling_days JOIN trading_days USING (date)
)
SELECT
    store_key,
    (SELECT date FROM trading_days WHERE day_no = steps.day_no + 1) AS first_day,
    (SELECT date FROM trading_days WHERE day_no = steps.day_no + step - 1) AS last_day,
    step::INTEGER - 1 AS gap_days,
    median(closed_step) OVER (PARTITION BY store_key)::DOUBLE AS usual_step_days,
    closed_step IS NULL AS is_open
FROM steps
QUALIFY step > 7 AND step >= 10 * usual_step_days
