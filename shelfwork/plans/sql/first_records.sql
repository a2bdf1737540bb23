-- uses: dump/extract_products
SELECT * FROM extract_products
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY file_name, record_no) = 1
