WITH mentions AS (
    SELECT
        unnest(['customer', 'seller', 'product']) AS entity,
        unnest([sale_customer_id, sale_seller_id, sale_product_id]) AS source_id,
        unnest([customer_key, seller_key, product_key]) AS member_key
    FROM {{clean_keyed_sales}}
)
SELECT
    entity,
    source_id,
    count(*) AS key_count,
    sum(lines)::BIGINT AS line_count,
    first(member_key ORDER BY lines DESC, member_key) AS main_key,
    max(lines) AS main_key_lines
FROM (SELECT *, count(*) AS lines FROM mentions WHERE source_id IS NOT NULL GROUP BY ALL)
GROUP BY entity, source_id
HAVING count(*) > 1
