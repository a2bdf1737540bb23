-- uses: dump/extract_category_paths
SELECT category_id, title
FROM extract_category_paths
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY file_name, record_no, path_no, pos) = 1
