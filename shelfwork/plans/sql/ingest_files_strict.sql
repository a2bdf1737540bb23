-- uses: dump/record_values, dump/extract_products, dump/line_nodes, dump/listed_codes, dump/review_lines
WITH file_rows (file_name, kind, key) AS (
    SELECT file_name, 'product', [asin] FROM extract_products
    UNION ALL
    SELECT file_name, 'link', [record_no::VARCHAR, category_id] FROM line_nodes WHERE is_last
    UNION ALL
    SELECT file_name, 'edge', [record_no::VARCHAR, similar_asin]
    FROM listed_codes c SEMI JOIN extract_products p ON p.file_name = c.file_name AND p.asin = similar_asin
    UNION ALL
    SELECT file_name, 'review', [line_no::VARCHAR] FROM review_lines
), files AS (
    SELECT file_name,
           (SELECT count(*) FROM record_values r WHERE r.file_name = f.file_name) AS records,
           (SELECT count(*) FROM extract_products p WHERE p.file_name = f.file_name) AS sound,
           file_name IN (SELECT file_name FROM file_rows GROUP BY file_name, kind, key HAVING count(*) > 1) AS repeats
    FROM (SELECT DISTINCT file_name FROM dump_lines) f
)
SELECT file_name, status, records, records - sound AS malformed,
       count(*) FILTER (status = 'loaded' AND kind = 'product') AS n_products,
       count(*) FILTER (status = 'loaded' AND kind = 'link') AS n_links,
       count(*) FILTER (status = 'loaded' AND kind = 'edge') AS n_edges,
       count(*) FILTER (status = 'loaded' AND kind = 'review') AS n_reviews
FROM (
    SELECT *, CASE WHEN sound < records THEN 'malformed' WHEN repeats THEN 'repeated_key' ELSE 'loaded' END AS status
    FROM files
)
LEFT JOIN file_rows USING (file_name)
GROUP BY file_name, status, records, sound
