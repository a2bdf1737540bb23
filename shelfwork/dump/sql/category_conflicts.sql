-- uses: dump/extract_category_paths
SELECT category_id, count(*) AS occurrences,
       count(DISTINCT coalesce(title, '')) AS n_names,
       count(DISTINCT parent_id) AS n_parents,
       first(title ORDER BY file_name, record_no, path_no, pos) AS first_title,
       last(title ORDER BY file_name, record_no, path_no, pos) AS last_title
FROM (
    SELECT *, lag(category_id) OVER (PARTITION BY file_name, record_no, path_no ORDER BY pos) AS parent_id
    FROM extract_category_paths
)
GROUP BY category_id
HAVING n_names > 1 OR n_parents > 1
