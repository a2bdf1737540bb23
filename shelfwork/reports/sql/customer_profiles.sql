WITH favorites AS (
    SELECT customer_id, product_group AS top_group
    FROM reviews JOIN products USING (asin)
    WHERE product_group IS NOT NULL
    GROUP BY customer_id, product_group
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_group) = 1
)
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
       min(review_date) AS first_date, max(review_date) AS last_date, avg(rating) AS avg_rating,
       median(votes) AS median_votes, sum(helpful)::BIGINT AS total_helpful, top_group
FROM reviews LEFT JOIN favorites USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, top_group
