-- uses: dump/extract_products, dump/review_lines
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS review_id,
       asin, review_date, customer_id, rating, votes, helpful
FROM review_lines JOIN extract_products USING (file_name, record_no)
