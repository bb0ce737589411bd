WITH members AS (
    SELECT 'store' AS member_type, store_key AS member_key, city, country FROM dim_stores
    UNION ALL
    SELECT 'supplier', supplier_key, city, country FROM dim_suppliers
)
SELECT
    member_type,
    member_key,
    sha256(sha256(coalesce(country, '')) || '||' || coalesce(city, '')) AS city_key,
    sha256(coalesce(country, '')) AS country_key,
    nullif(city, '') AS city,
    nullif(country, '') AS country
FROM members
