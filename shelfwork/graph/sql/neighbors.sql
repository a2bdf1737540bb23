-- uses: graph/proper_edges
SELECT asin, similar_asin AS neighbor FROM proper_edges
UNION
SELECT similar_asin, asin FROM proper_edges
