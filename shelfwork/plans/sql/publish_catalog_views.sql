-- uses: reports/similar_count, reports/category_count, reports/rating_count
SELECT product_group, count(*) AS n_products,
       coalesce(sum(total_similar), 0)::BIGINT AS total_similar,
       coalesce(sum(total_category), 0)::BIGINT AS total_category,
       coalesce(sum(total_reviews), 0)::BIGINT AS total_reviews,
       avg(avg_rating) AS mean_product_rating
FROM products
LEFT JOIN similar_count USING (asin)
LEFT JOIN category_count USING (asin)
LEFT JOIN rating_count USING (asin)
GROUP BY product_group
