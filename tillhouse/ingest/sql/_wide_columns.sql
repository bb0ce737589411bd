-- The columns of a CSV record: position, name, kind of value and length limit.
SELECT * FROM (VALUES
    (1, 'id', 'bigint', NULL),
    (2, 'customer_first_name', 'text', 100),
    (3, 'customer_last_name', 'text', 100),
    (4, 'customer_age', 'int', NULL),
    (5, 'customer_email', 'text', 255),
    (6, 'customer_country', 'text', 100),
    (7, 'customer_postal_code', 'text', 50),
    (8, 'customer_pet_type', 'text', 100),
    (9, 'customer_pet_name', 'text', 100),
    (10, 'customer_pet_breed', 'text', 100),
    (11, 'seller_first_name', 'text', 100),
    (12, 'seller_last_name', 'text', 100),
    (13, 'seller_email', 'text', 255),
    (14, 'seller_country', 'text', 100),
    (15, 'seller_postal_code', 'text', 50),
    (16, 'product_name', 'text', 255),
    (17, 'product_category', 'text', 100),
    (18, 'product_price', 'amount', NULL),
    (19, 'product_quantity', 'int', NULL),
    (20, 'sale_date', 'date', NULL),
    (21, 'sale_customer_id', 'bigint', NULL),
    (22, 'sale_seller_id', 'bigint', NULL),
    (23, 'sale_product_id', 'bigint', NULL),
    (24, 'sale_quantity', 'int', NULL),
    (25, 'sale_total_price', 'amount', NULL),
    (26, 'store_name', 'text', 255),
    (27, 'store_location', 'text', 255),
    (28, 'store_city', 'text', 100),
    (29, 'store_state', 'text', 100),
    (30, 'store_country', 'text', 100),
    (31, 'store_phone', 'text', 50),
    (32, 'store_email', 'text', 255),
    (33, 'pet_category', 'text', 100),
    (34, 'product_weight', 'amount', NULL),
    (35, 'product_color', 'text', 100),
    (36, 'product_size', 'text', 100),
    (37, 'product_brand', 'text', 100),
    (38, 'product_material', 'text', 100),
    (39, 'product_description', 'text', NULL),
    (40, 'product_rating', 'rating', NULL),
    (41, 'product_reviews', 'int', NULL),
    (42, 'product_release_date', 'date', NULL),
    (43, 'product_expiry_date', 'date', NULL),
    (44, 'supplier_name', 'text', 255),
    (45, 'supplier_contact', 'text', 255),
    (46, 'supplier_email', 'text', 255),
    (47, 'supplier_phone', 'text', 50),
    (48, 'supplier_address', 'text', 255),
    (49, 'supplier_city', 'text', 100),
    (50, 'supplier_country', 'text', 100)
) AS wide_columns (place, column_name, kind, max_length)
