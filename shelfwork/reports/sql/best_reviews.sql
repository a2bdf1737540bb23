SELECT review_id, helpful AS helpfulness, rating
FROM reviews
WHERE asin = '0042000174'
ORDER BY rating DESC NULLS LAST, helpful DESC NULLS LAST, review_id
LIMIT 5
