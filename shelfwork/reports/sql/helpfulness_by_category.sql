SELECT category_id, title, avg(helpful) AS avg_helpfulness
FROM reviews
SEMI JOIN products USING (asin)
JOIN (SELECT DISTINCT * FROM product_categories) USING (asin)
JOIN categories USING (category_id)
GROUP BY ALL
