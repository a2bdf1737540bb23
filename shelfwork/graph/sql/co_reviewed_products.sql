WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size
    FROM (
        SELECT DISTINCT asin, customer_id
        FROM reviews SEMI JOIN products USING (asin)
        WHERE customer_id <> 'CANONYMOUS000'
    )
), pairs AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS shared_customers,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audience a JOIN audience b ON a.customer_id = b.customer_id AND a.asin <> b.asin
    GROUP BY a.asin, b.asin, a.size, b.size
    HAVING count(*) >= 2
)
SELECT asin, other_asin,
       (row_number() OVER (PARTITION BY asin ORDER BY shared_customers DESC, other_asin))::INTEGER AS rank,
       shared_customers, jaccard,
       EXISTS (FROM similar_raw s WHERE s.asin = pairs.asin AND s.similar_asin = other_asin) AS listed
FROM pairs
QUALIFY rank <= 5
