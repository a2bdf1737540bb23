SELECT asin, title, avg(helpful) AS avg_helpfulness
FROM products JOIN reviews USING (asin)
GROUP BY ALL
