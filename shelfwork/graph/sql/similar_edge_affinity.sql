-- uses: graph/proper_edges
WITH ends AS (
    SELECT asin, product_group,
           coalesce(list(category_id) FILTER (category_id IS NOT NULL), []) AS links
    FROM products LEFT JOIN product_categories USING (asin)
    GROUP BY ALL
)
SELECT e.asin, e.similar_asin, back.asin IS NOT NULL AS reciprocal,
       a.product_group = b.product_group AS same_group,
       len(list_intersect(a.links, b.links)) AS shared_categories,
       shared_categories / nullif(len(list_distinct(a.links || b.links)), 0) AS category_jaccard
FROM proper_edges e
JOIN ends a ON a.asin = e.asin
JOIN ends b ON b.asin = e.similar_asin
LEFT JOIN proper_edges back ON back.asin = e.similar_asin AND back.similar_asin = e.asin
