-- uses: plans/first_records, dump/listed_codes, dump/line_nodes, dump/review_lines
WITH merged AS (
    SELECT asin, id, title, product_group, sales_rank, review_total,
           CASE WHEN asin IN (SELECT asin FROM products) THEN 'replaced' ELSE 'inserted' END AS action
    FROM first_records
    UNION ALL
    SELECT asin, id, title, product_group, sales_rank, review_total, 'kept'
    FROM products ANTI JOIN first_records USING (asin)
), edges AS (
    SELECT asin, similar_asin FROM listed_codes SEMI JOIN first_records USING (file_name, record_no)
    UNION
    SELECT asin, similar_asin FROM similar_raw ANTI JOIN first_records USING (asin)
), links AS (
    SELECT asin, category_id FROM line_nodes JOIN first_records USING (file_name, record_no) WHERE is_last
    UNION
    SELECT asin, category_id FROM product_categories ANTI JOIN first_records USING (asin)
), review_rows AS (
    SELECT asin FROM review_lines JOIN first_records USING (file_name, record_no)
    UNION ALL
    SELECT asin FROM reviews ANTI JOIN first_records USING (asin)
)
SELECT *,
       (SELECT count(*) FROM edges e WHERE e.asin = m.asin AND similar_asin IN (SELECT asin FROM merged)) AS total_similar,
       (SELECT count(*) FROM links l WHERE l.asin = m.asin) AS total_category,
       (SELECT count(*) FROM review_rows r WHERE r.asin = m.asin) AS total_reviews
FROM merged m
