SELECT min(review_id) AS review_id, asin, review_date, customer_id, rating, votes, helpful,
       count(*) AS copies
FROM reviews
GROUP BY ALL
