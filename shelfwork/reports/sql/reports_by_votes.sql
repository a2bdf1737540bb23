WITH own AS (
    SELECT * FROM reviews WHERE asin = '0042000174'
), known AS (
    SELECT * FROM reviews SEMI JOIN products USING (asin)
), ranked (report, position, item, measure) AS (
    SELECT 'best_reviews',
           row_number() OVER (ORDER BY rating DESC NULLS LAST, votes DESC NULLS LAST, review_id),
           review_id::VARCHAR, votes
    FROM own
    UNION ALL
    SELECT 'worst_reviews',
           row_number() OVER (ORDER BY rating NULLS LAST, votes DESC NULLS LAST, review_id),
           review_id::VARCHAR, votes
    FROM own
    UNION ALL
    SELECT 'most_helpful_products', row_number() OVER (ORDER BY avg(votes) DESC NULLS LAST, asin),
           asin, avg(votes)
    FROM known
    GROUP BY asin
    UNION ALL
    SELECT 'most_helpful_categories',
           row_number() OVER (ORDER BY avg(votes) DESC NULLS LAST, category_id),
           category_id, avg(votes)
    FROM known
    JOIN (SELECT DISTINCT * FROM product_categories) USING (asin)
    JOIN categories USING (category_id)
    GROUP BY category_id
)
SELECT report, position::INTEGER AS position, item, measure::DOUBLE AS measure
FROM ranked
WHERE position <= CASE report WHEN 'most_helpful_products' THEN 10 ELSE 5 END
