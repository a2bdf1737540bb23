-- uses: plans/csv_outcomes, quality/csv_rows
WITH loaded AS (
    SELECT r.export_name, r.table_name, fields AS f
    FROM csv_rows r JOIN csv_outcomes USING (line_id) WHERE outcome = 'loaded'
), goods AS (
    SELECT export_name, f[2] AS asin, f[4] AS product_group, try_cast(f[5] AS INTEGER) AS sales_rank
    FROM loaded WHERE table_name = 'products'
), opinions AS (
    SELECT export_name, try_cast(f[1] AS BIGINT) AS review_id, f[2] AS asin, try_cast(f[3] AS DATE) AS day,
           f[4] AS customer_id, try_cast(f[5] AS INTEGER) AS rating, try_cast(f[7] AS INTEGER) AS helpful
    FROM loaded WHERE table_name = 'reviews'
), pairs AS (
    SELECT export_name, table_name, f[1] AS asin, f[2] AS other FROM loaded
), chosen AS (
    SELECT export_name, asin, sales_rank AS own_rank
    FROM goods LEFT JOIN opinions USING (export_name, asin) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY export_name ORDER BY count(review_id) DESC, asin) = 1
), own AS (
    FROM opinions SEMI JOIN chosen USING (export_name, asin)
), ranked(export_name, report, most, product_group, item, measure, place) AS (
    SELECT export_name, 'best_reviews', 5, NULL, review_id::VARCHAR, helpful::DOUBLE,
           row_number() OVER (PARTITION BY export_name ORDER BY rating DESC, helpful DESC, review_id)
    FROM own
    UNION ALL
    SELECT export_name, 'worst_reviews', 5, NULL, review_id::VARCHAR, helpful,
           row_number() OVER (PARTITION BY export_name ORDER BY rating, helpful DESC, review_id)
    FROM own
    UNION ALL
    SELECT c.export_name, 'better_selling_similar', NULL, NULL, other, NULL, row_number() OVER (ORDER BY other)
    FROM chosen c JOIN pairs USING (export_name, asin) JOIN goods g ON g.export_name = c.export_name AND g.asin = other
    WHERE table_name = 'similar_products' AND sales_rank < own_rank
    UNION ALL
    SELECT export_name, 'daily_rating', NULL, NULL, day::VARCHAR, avg(rating), row_number() OVER (ORDER BY day)
    FROM own GROUP BY export_name, day
    UNION ALL
    SELECT export_name, 'top_sellers_by_group', 10, product_group, asin, sales_rank,
           row_number() OVER (PARTITION BY export_name, product_group ORDER BY sales_rank, asin)
    FROM goods WHERE sales_rank > 0
    UNION ALL
    SELECT export_name, 'most_helpful_products', 10, NULL, asin, avg(helpful),
           row_number() OVER (PARTITION BY export_name ORDER BY avg(helpful) DESC, asin)
    FROM opinions WHERE asin IS NOT NULL GROUP BY export_name, asin
    UNION ALL
    SELECT export_name, 'most_helpful_categories', 5, NULL, other, avg(helpful),
           row_number() OVER (PARTITION BY export_name ORDER BY avg(helpful) DESC, other)
    FROM opinions JOIN pairs USING (export_name, asin) WHERE table_name = 'product_categories'
    GROUP BY export_name, other
    UNION ALL
    SELECT export_name, 'top_reviewers_by_group', 10, product_group, customer_id, count(*),
           row_number() OVER (PARTITION BY export_name, product_group ORDER BY count(*) DESC, customer_id)
    FROM opinions JOIN goods USING (export_name, asin) GROUP BY export_name, product_group, customer_id
)
SELECT export_name, report,
       (row_number() OVER (PARTITION BY export_name, report ORDER BY product_group, place))::INTEGER AS position,
       product_group, item, measure
FROM ranked WHERE most IS NULL OR place <= most
