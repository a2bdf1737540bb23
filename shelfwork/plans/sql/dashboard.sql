-- uses: reports/best_reviews, reports/worst_reviews, reports/better_selling_similar
-- uses: reports/daily_rating, reports/top_sellers_by_group, reports/most_helpful_products
-- uses: reports/most_helpful_categories, reports/top_reviewers_by_group
SELECT 'best_reviews' AS report, NULL::VARCHAR AS product_group, review_id::VARCHAR AS item,
       helpfulness::DOUBLE AS measure
FROM best_reviews
UNION ALL SELECT 'worst_reviews', NULL, review_id::VARCHAR, helpfulness FROM worst_reviews
UNION ALL SELECT 'better_selling_similar', NULL, similar_asin, NULL FROM better_selling_similar
UNION ALL SELECT 'daily_rating', NULL, review_date::VARCHAR, avg_rating FROM daily_rating
UNION ALL SELECT 'top_sellers_by_group', product_group, asin, sales_rank FROM top_sellers_by_group
UNION ALL SELECT 'most_helpful_products', NULL, asin, avg_helpfulness FROM most_helpful_products
UNION ALL SELECT 'most_helpful_categories', NULL, category_id, avg_helpfulness FROM most_helpful_categories
UNION ALL SELECT 'top_reviewers_by_group', product_group, customer_id, review_count FROM top_reviewers_by_group
