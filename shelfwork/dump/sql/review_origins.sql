-- uses: dump/extract_products, dump/review_lines
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS review_id, asin,
       (row_number() OVER (PARTITION BY file_name, record_no ORDER BY line_no))::INTEGER AS pos,
       file_name, record_no, line_no
FROM review_lines JOIN extract_products USING (file_name, record_no)
