SELECT asin, count(*) AS total_category FROM product_categories GROUP BY asin
