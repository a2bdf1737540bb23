-- uses: reports/category_members
SELECT category_id, title, count(DISTINCT asin) AS n_products, count(review_id) AS n_reviews,
       avg(rating) AS avg_rating, avg(helpful) AS avg_helpfulness
FROM categories
LEFT JOIN (FROM category_members SEMI JOIN products USING (asin)) USING (category_id)
LEFT JOIN reviews USING (asin)
GROUP BY ALL
