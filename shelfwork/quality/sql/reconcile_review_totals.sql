SELECT asin, review_total, count(review_id) AS present,
       coalesce(review_total, 0) - present AS missing, max(review_date) AS last_review_date
FROM products LEFT JOIN reviews USING (asin)
GROUP BY asin, review_total
HAVING missing <> 0
