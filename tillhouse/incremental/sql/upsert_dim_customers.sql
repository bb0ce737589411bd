WITH newest AS (
    SELECT
        customer_key,
        sale_customer_id AS source_customer_id,
        customer_first_name AS first_name,
        customer_last_name AS last_name,
        customer_age AS age,
        customer_email AS email,
        customer_country AS country,
        customer_postal_code AS postal_code,
        customer_pet_type AS pet_type,
        customer_pet_name AS pet_name,
        customer_pet_breed AS pet_breed,
        pet_category
    FROM {{clean_keyed_sales}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_key
        ORDER BY
            sale_date DESC NULLS LAST,
            sale_customer_id DESC NULLS LAST,
            customer_first_name DESC NULLS LAST,
            customer_last_name DESC NULLS LAST,
            customer_age DESC NULLS LAST,
            customer_email DESC NULLS LAST,
            customer_country DESC NULLS LAST,
            customer_postal_code DESC NULLS LAST,
            customer_pet_type DESC NULLS LAST,
            customer_pet_name DESC NULLS LAST,
            customer_pet_breed DESC NULLS LAST,
            pet_category DESC NULLS LAST
    ) = 1
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM dim_customers)
SELECT
    *,
    CASE WHEN customer_key IN (SELECT customer_key FROM dim_customers) THEN 'updated' ELSE 'inserted' END
        AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM dim_customers ANTI JOIN changed USING (customer_key)
