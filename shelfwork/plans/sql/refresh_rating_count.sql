-- uses: plans/upsert_reviews
SELECT asin,
       count(*) FILTER (NOT is_new) AS old_reviews, count(*) FILTER (is_new) AS new_reviews,
       avg(rating) FILTER (NOT is_new) AS old_avg_rating, avg(rating) FILTER (is_new) AS new_avg_rating
FROM (
    SELECT *, review_id IN (SELECT review_id FROM review_feed) AS in_feed
    FROM (
        SELECT review_id, asin, rating, false AS is_new FROM reviews
        UNION ALL
        SELECT review_id, asin, rating, true FROM upsert_reviews
    )
)
WHERE asin IS NOT NULL
GROUP BY asin
HAVING bool_or(in_feed)
