-- uses: dump/extract_products
SELECT file_name, record_no, asin, id FROM extract_products WHERE discontinued
