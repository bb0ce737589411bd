WITH contents AS (
    SELECT DISTINCT (customer_key, store_key, date_key) AS basket, product_key
    FROM fact_sales
    WHERE date_key IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets FROM contents)
SELECT
    a.product_key AS product_a,
    b.product_key AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.baskets, b.baskets
HAVING count(*) >= 2
