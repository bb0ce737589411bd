SELECT DISTINCT
    strftime(sale_date, '%Y%m%d')::BIGINT AS date_key,
    sale_date AS date,
    year(sale_date)::INTEGER AS year,
    quarter(sale_date)::INTEGER AS quarter,
    month(sale_date)::INTEGER AS month,
    day(sale_date)::INTEGER AS day,
    strftime(sale_date, '%a') AS weekday
FROM raw_sales
WHERE sale_date IS NOT NULL
