SELECT asin, count(*) AS total_reviews, avg(rating) AS avg_rating FROM reviews GROUP BY asin
