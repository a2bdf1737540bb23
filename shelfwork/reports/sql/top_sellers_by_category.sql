-- uses: reports/category_members
SELECT category_id,
       (row_number() OVER (PARTITION BY category_id ORDER BY sales_rank, asin))::INTEGER AS rank,
       asin, sales_rank
FROM category_members JOIN categories USING (category_id) JOIN products USING (asin)
WHERE sales_rank > 0
QUALIFY rank <= 10
