-- uses: dump/extract_products, dump/line_nodes
SELECT file_name, record_no,
       (dense_rank() OVER (PARTITION BY file_name, record_no ORDER BY line_no))::INTEGER AS path_no,
       pos, asin, category_id, n.title
FROM line_nodes n JOIN extract_products USING (file_name, record_no)
