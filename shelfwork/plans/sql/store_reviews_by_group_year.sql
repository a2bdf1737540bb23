SELECT nullif(product_group, '') AS product_group, year(review_date)::INTEGER AS review_year,
       count(*) AS n_reviews, count(DISTINCT asin) AS n_products, avg(rating) AS avg_rating
FROM reviews JOIN products USING (asin)
GROUP BY ALL
