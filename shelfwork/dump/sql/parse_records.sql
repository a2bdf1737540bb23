-- uses: dump/extract_products, dump/record_values, dump/extract_category_paths, dump/review_lines
WITH paths AS (
    SELECT file_name, record_no, list(nodes ORDER BY path_no) AS path_list
    FROM (
        SELECT file_name, record_no, path_no,
               list({'title': title, 'category_id': category_id} ORDER BY pos) AS nodes
        FROM extract_category_paths
        GROUP BY file_name, record_no, path_no
    )
    GROUP BY file_name, record_no
), held_reviews AS (
    SELECT file_name, record_no,
           list({'review_date': review_date, 'customer_id': customer_id, 'rating': rating,
                 'votes': votes, 'helpful': helpful} ORDER BY line_no) AS review_list
    FROM review_lines
    GROUP BY file_name, record_no
)
SELECT p.*, coalesce(listed, []) AS similar_asins, coalesce(path_list, []) AS paths,
       coalesce(review_list, []) AS reviews
FROM extract_products p
JOIN record_values USING (file_name, record_no)
LEFT JOIN paths USING (file_name, record_no)
LEFT JOIN held_reviews USING (file_name, record_no)
