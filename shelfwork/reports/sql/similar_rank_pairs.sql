-- uses: graph/known_edges
SELECT e.asin, e.similar_asin, own.sales_rank, other.sales_rank AS similar_rank
FROM known_edges e
JOIN products own ON own.asin = e.asin
JOIN products other ON other.asin = e.similar_asin
