-- Each effect is the slope on what the other predictor leaves unexplained.
WITH products AS (
    SELECT category, rating::DOUBLE AS r, ln(price::DOUBLE) AS p, ln(greatest(quantity, 1)) AS v
    FROM {{products_sold}}
    WHERE rating IS NOT NULL AND price > 0 AND quantity > 0
),
unexplained AS (
    SELECT
        *,
        r - p * regr_slope(r, p) OVER w AS own_r,
        p - r * regr_slope(p, r) OVER w AS own_p
    FROM products
    WINDOW w AS (PARTITION BY category)
    QUALIFY count(*) OVER w >= 10
        AND count(DISTINCT r) OVER w > 1
        AND count(DISTINCT p) OVER w > 1
        AND count(DISTINCT v) OVER w > 1
        AND regr_r2(r, p) OVER w <= 0.9999
),
fits AS (
    SELECT
        category,
        regr_slope(v, own_r) AS rating_effect,
        regr_slope(v, own_p) AS price_elasticity,
        avg(v) - rating_effect * avg(r) - price_elasticity * avg(p) AS intercept,
        regr_r2(v, r) + regr_r2(v, own_p) AS r_squared
    FROM unexplained
    GROUP BY category
)
SELECT
    sizes.category AS product_category,
    product_count, intercept, rating_effect, price_elasticity, r_squared
FROM (SELECT category, count(*) AS product_count FROM products GROUP BY category) AS sizes
LEFT JOIN fits ON sizes.category IS NOT DISTINCT FROM fits.category
