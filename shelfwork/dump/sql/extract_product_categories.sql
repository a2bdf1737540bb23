-- uses: dump/extract_products, dump/line_nodes
SELECT asin, category_id
FROM line_nodes JOIN extract_products USING (file_name, record_no)
WHERE is_last
