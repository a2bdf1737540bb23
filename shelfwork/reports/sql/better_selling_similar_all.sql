-- uses: reports/similar_rank_pairs
SELECT *, (row_number() OVER (PARTITION BY asin ORDER BY similar_rank, similar_asin))::INTEGER AS position
FROM similar_rank_pairs
WHERE similar_rank < sales_rank
