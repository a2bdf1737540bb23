WITH states AS (
    SELECT asin, title, product_group, sales_rank, review_total, seen_at, event_id
    FROM product_feed SEMI JOIN products USING (asin)
    UNION ALL BY NAME
    SELECT asin, title, product_group, sales_rank, review_total FROM products
), gone AS (
    SELECT asin FROM states
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY seen_at DESC NULLS LAST, event_id DESC) = 1
        AND title IS NULL AND product_group IS NULL AND sales_rank IS NULL AND review_total IS NULL
), mentions AS (
    SELECT 'products' AS table_name, asin, asin AS other FROM products
    UNION ALL SELECT 'product_categories', asin, asin FROM product_categories
    UNION ALL SELECT 'similar_raw', asin, similar_asin FROM similar_raw
    UNION ALL SELECT 'reviews', asin, asin FROM reviews
)
SELECT table_name, asin,
       count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows
FROM (SELECT *, coalesce(asin IN (FROM gone) OR other IN (FROM gone), false) AS moves FROM mentions)
GROUP BY table_name, asin
