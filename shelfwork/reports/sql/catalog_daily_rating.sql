SELECT review_date, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM reviews
GROUP BY review_date
ORDER BY review_date NULLS LAST
