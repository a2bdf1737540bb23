SELECT similar_asin, count(DISTINCT asin) AS listed_by,
       min(sales_rank) FILTER (sales_rank > 0) AS best_lister_rank
FROM similar_raw JOIN products USING (asin)
WHERE similar_asin NOT IN (SELECT asin FROM products)
GROUP BY similar_asin
