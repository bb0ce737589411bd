WITH RECURSIVE edges AS (
    SELECT 'c' || customer_key AS node, 'p' || product_key AS neighbour FROM fact_sales
    UNION
    SELECT 'p' || product_key, 'c' || customer_key FROM fact_sales
),
scores AS (
    SELECT 0 AS iteration, node, count(*) AS degree, 1::DOUBLE AS score FROM edges GROUP BY node
    UNION ALL
    SELECT iteration + 1, neighbour, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node)
    WHERE iteration < 10
    GROUP BY iteration, neighbour
)
SELECT node[2:] AS product_key, degree AS buyer_count, score AS importance
FROM scores
WHERE iteration = 10 AND node LIKE 'p%'
