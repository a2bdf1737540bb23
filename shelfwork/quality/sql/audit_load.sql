SELECT count(*) AS n_products,
       count(*) FILTER (
           title IS NULL AND product_group IS NULL AND sales_rank IS NULL AND review_total IS NULL
       ) AS n_discontinued,
       coalesce(sum(review_total), 0)::BIGINT AS declared_reviews,
       coalesce(sum(present), 0)::BIGINT AS matched_reviews,
       ((SELECT count(*) FROM reviews) - coalesce(sum(present), 0))::BIGINT AS unmatched_reviews,
       count(*) FILTER (present < review_total) AS n_short,
       count(*) FILTER (present > review_total) AS n_over
FROM (SELECT *, (SELECT count(*) FROM reviews r WHERE r.asin = p.asin) AS present FROM products p)
