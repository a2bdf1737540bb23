-- uses: graph/proper_edges
WITH RECURSIVE ranked AS (
    SELECT asin, sales_rank FROM products WHERE sales_rank > 0
), successors AS (
    SELECT a.asin, b.asin AS next_asin, b.sales_rank AS next_rank
    FROM proper_edges e JOIN ranked a ON a.asin = e.asin JOIN ranked b ON b.asin = e.similar_asin
    WHERE b.sales_rank < a.sales_rank
    QUALIFY row_number() OVER (PARTITION BY a.asin ORDER BY b.sales_rank, b.asin) = 1
), walks AS (
    SELECT asin, asin AS final_asin, sales_rank AS final_rank, 0 AS hops FROM ranked
    UNION ALL
    SELECT w.asin, next_asin, next_rank, hops + 1 FROM walks w JOIN successors s ON s.asin = w.final_asin
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY asin)
