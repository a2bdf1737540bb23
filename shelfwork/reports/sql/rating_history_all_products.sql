SELECT DISTINCT asin, review_date,
       count(*) OVER that_day AS day_reviews, avg(rating) OVER that_day AS day_avg,
       avg(rating) OVER last_30 AS avg_30d,
       count(*) OVER so_far AS total_reviews, avg(rating) OVER so_far AS total_avg
FROM reviews
WHERE asin IS NOT NULL AND review_date IS NOT NULL AND rating IS NOT NULL
WINDOW that_day AS (PARTITION BY asin, review_date),
       last_30 AS (PARTITION BY asin ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING),
       so_far AS (PARTITION BY asin ORDER BY review_date)
