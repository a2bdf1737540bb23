-- uses: dump/record_values, dump/extract_products
-- The similar codes that each well-formed record lists.
SELECT file_name, record_no, asin, unnest(listed) AS similar_asin
FROM record_values SEMI JOIN extract_products USING (file_name, record_no)
