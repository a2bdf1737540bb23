WITH cells AS (
    SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'categories', * FROM (SELECT COLUMNS(*)::VARCHAR FROM categories)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_categories', * FROM product_categories
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'category_closure', * FROM (SELECT COLUMNS(*)::VARCHAR FROM category_closure)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'similar_raw', * FROM similar_raw
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       row_count - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       CASE data_type WHEN 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS total_chars
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'products', 'categories', 'product_categories', 'category_closure', 'reviews', 'similar_raw'
)
GROUP BY table_name, column_name, data_type
