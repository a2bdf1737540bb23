SELECT review_date, avg(rating) AS avg_rating
FROM reviews SEMI JOIN products USING (asin)
WHERE asin = '0042000174'
GROUP BY review_date
ORDER BY review_date NULLS LAST
