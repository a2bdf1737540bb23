SELECT product_group, customer_id, count(*) AS review_count,
       row_number() OVER (PARTITION BY product_group ORDER BY count(*) DESC, customer_id NULLS LAST) AS rank
FROM reviews JOIN products USING (asin)
GROUP BY product_group, customer_id
