SELECT DISTINCT asin, review_date,
       count(*) OVER that_day AS day_reviews, count(*) OVER earlier AS prior_reviews,
       avg(rating) OVER that_day AS day_avg_rating, avg(rating) OVER earlier AS prior_avg_rating
FROM reviews
WHERE asin IS NOT NULL AND review_date IS NOT NULL
WINDOW that_day AS (PARTITION BY asin, review_date),
       earlier AS (
           PARTITION BY asin ORDER BY review_date
           RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
QUALIFY day_reviews >= 5 AND 28 * day_reviews >= 5 * prior_reviews
