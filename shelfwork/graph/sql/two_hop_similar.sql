-- uses: graph/proper_edges
SELECT *, (row_number() OVER (PARTITION BY asin ORDER BY n_paths DESC, candidate_asin))::INTEGER AS rank
FROM (
    SELECT a.asin, b.similar_asin AS candidate_asin, count(*) AS n_paths
    FROM proper_edges a JOIN proper_edges b ON a.similar_asin = b.asin
    ANTI JOIN proper_edges d ON d.asin = a.asin AND d.similar_asin = b.similar_asin
    WHERE a.asin <> b.similar_asin
    GROUP BY ALL
)
QUALIFY rank <= 5
