-- uses: graph/known_edges
SELECT asin, count(*) AS total_similar FROM known_edges GROUP BY asin
