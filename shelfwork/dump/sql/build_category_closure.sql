-- uses: dump/extract_category_paths
SELECT a.category_id AS ancestor_id, d.category_id AS descendant_id, d.pos - a.pos AS depth
FROM extract_category_paths a JOIN extract_category_paths d USING (file_name, record_no, path_no)
WHERE a.pos <= d.pos
QUALIFY row_number() OVER (
    PARTITION BY a.category_id, d.category_id
    ORDER BY file_name, record_no, path_no, a.pos, d.pos DESC
) = 1
