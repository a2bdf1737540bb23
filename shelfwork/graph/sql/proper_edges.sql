-- uses: graph/known_edges
SELECT * FROM known_edges WHERE asin <> similar_asin
