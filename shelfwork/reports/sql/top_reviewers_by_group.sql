SELECT product_group, customer_id, count(*) AS review_count
FROM reviews JOIN products USING (asin)
GROUP BY product_group, customer_id
QUALIFY row_number() OVER (PARTITION BY product_group ORDER BY review_count DESC, customer_id NULLS LAST) <= 10
ORDER BY product_group NULLS LAST, review_count DESC, customer_id NULLS LAST
