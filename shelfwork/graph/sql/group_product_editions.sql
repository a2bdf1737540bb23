WITH RECURSIVE words AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size
    FROM (
        SELECT DISTINCT asin, product_group, lower(unnest(regexp_extract_all(title, '[\pL\pN]+'))) AS word
        FROM products
    )
), matches AS (
    SELECT a.asin, b.asin AS other
    FROM words a JOIN words b ON a.word = b.word AND a.product_group IS NOT DISTINCT FROM b.product_group
    GROUP BY a.asin, b.asin, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), editions (asin, edition) AS (
    SELECT asin, asin FROM products
    UNION
    SELECT e.asin, m.other FROM editions e JOIN matches m ON m.asin = e.edition
), ratings AS (
    SELECT asin, count(*) AS n, sum(rating) AS stars, count(rating) AS rated FROM reviews GROUP BY asin
)
SELECT e.asin,
       first(p.asin ORDER BY CASE WHEN p.sales_rank > 0 THEN p.sales_rank END NULLS LAST, p.asin) AS work_asin,
       count(*) AS n_editions, coalesce(sum(n), 0)::BIGINT AS work_reviews,
       sum(stars) / nullif(sum(rated), 0) AS work_avg_rating
FROM editions e JOIN products p ON p.asin = e.edition LEFT JOIN ratings r ON r.asin = e.edition
GROUP BY e.asin
