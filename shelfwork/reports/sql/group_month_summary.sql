SELECT CASE grouping(product_group, review_month) WHEN 0 THEN 'month' WHEN 1 THEN 'group' ELSE 'all' END AS level,
       product_group, review_month, count(*) AS n_reviews,
       count(DISTINCT customer_id) AS n_customers, avg(rating) AS avg_rating,
       sum(helpful) FILTER (has_both) / nullif(sum(votes) FILTER (has_both), 0) AS helpful_share
FROM (
    SELECT *, date_trunc('month', review_date)::DATE AS review_month,
           helpful IS NOT NULL AND votes IS NOT NULL AS has_both
    FROM reviews JOIN products USING (asin)
    WHERE review_date IS NOT NULL
)
GROUP BY ROLLUP (product_group, review_month)
