-- uses: graph/neighbors
WITH degrees AS (
    SELECT asin, count(*) AS n FROM neighbors GROUP BY asin
), closed AS (
    SELECT a.asin, count(*) AS t
    FROM neighbors a
    JOIN neighbors b ON a.asin = b.asin AND a.neighbor < b.neighbor
    JOIN neighbors c ON c.asin = a.neighbor AND c.neighbor = b.neighbor
    GROUP BY a.asin
)
SELECT asin, coalesce(n, 0) AS degree, coalesce(t, 0) AS triangles,
       CASE WHEN degree < 2 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END AS clustering
FROM products LEFT JOIN degrees USING (asin) LEFT JOIN closed USING (asin)
