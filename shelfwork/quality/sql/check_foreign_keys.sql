WITH to_products (table_name, column_name, missing_value) AS (
    SELECT 'product_categories', 'asin', asin FROM product_categories
    UNION ALL SELECT 'reviews', 'asin', asin FROM reviews
    UNION ALL SELECT 'similar_raw', 'asin', asin FROM similar_raw
    UNION ALL SELECT 'similar_raw', 'similar_asin', similar_asin FROM similar_raw
), to_categories (table_name, column_name, missing_value) AS (
    SELECT 'product_categories', 'category_id', category_id FROM product_categories
    UNION ALL SELECT 'category_closure', 'ancestor_id', ancestor_id FROM category_closure
    UNION ALL SELECT 'category_closure', 'descendant_id', descendant_id FROM category_closure
)
SELECT *, count(*) AS n
FROM (
    FROM to_products ANTI JOIN products ON asin = missing_value
    UNION ALL
    FROM to_categories ANTI JOIN categories ON category_id = missing_value
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
