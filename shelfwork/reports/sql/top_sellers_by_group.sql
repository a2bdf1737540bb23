SELECT product_group, asin, title, sales_rank,
       row_number() OVER (PARTITION BY product_group ORDER BY sales_rank, asin) AS rank
FROM products
WHERE sales_rank > 0
QUALIFY rank <= 10
ORDER BY product_group NULLS LAST, rank
