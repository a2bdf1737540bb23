-- uses: graph/known_edges
SELECT * FROM known_edges
