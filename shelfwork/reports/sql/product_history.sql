WITH states AS (
    SELECT asin, title, product_group, sales_rank, review_total, seen_at
    FROM product_feed
    WHERE asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin, seen_at ORDER BY event_id DESC) = 1
    UNION ALL
    SELECT asin, title, product_group, sales_rank, review_total, NULL FROM products
), changes AS (
    SELECT *
    FROM states
    WINDOW w AS (PARTITION BY asin ORDER BY seen_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR title IS DISTINCT FROM lag(title) OVER w
         OR product_group IS DISTINCT FROM lag(product_group) OVER w
         OR sales_rank IS DISTINCT FROM lag(sales_rank) OVER w
         OR review_total IS DISTINCT FROM lag(review_total) OVER w
)
SELECT asin, (row_number() OVER w)::INTEGER AS version, title, product_group, sales_rank,
       review_total, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY asin ORDER BY seen_at NULLS FIRST)
