-- uses: plans/latest_reviews
SELECT *, CASE WHEN review_id IN (SELECT review_id FROM reviews) THEN 'updated' ELSE 'inserted' END AS action
FROM latest_reviews
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM reviews ANTI JOIN latest_reviews USING (review_id)
