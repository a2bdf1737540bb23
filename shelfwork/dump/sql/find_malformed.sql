-- uses: dump/record_values, dump/summary_lines, dump/review_lines, dump/line_nodes
WITH paths AS (
    SELECT file_name, record_no,
           bool_or(category_id IS NULL) AS is_bad, max(length(category_id)) AS longest
    FROM line_nodes
    GROUP BY file_name, record_no, line_no
), faults AS (
    SELECT file_name, record_no, 'bad_id' AS error
    FROM record_values WHERE NOT regexp_full_match(id_text, '[0-9]{1,18}')
    UNION
    SELECT file_name, record_no, 'missing_asin' FROM record_values WHERE asin IS NULL
    UNION
    SELECT file_name, record_no, 'bad_sales_rank'
    FROM record_values WHERE rank_text IS NOT NULL AND sales_rank IS NULL
    UNION
    SELECT file_name, record_no, 'bad_similar_count'
    FROM record_values WHERE similar_tokens IS NOT NULL AND listed IS NULL
    UNION
    SELECT file_name, record_no, 'bad_category' FROM paths WHERE is_bad
    UNION
    SELECT file_name, record_no, 'bad_review_summary'
    FROM record_values ANTI JOIN summary_lines USING (file_name, record_no) WHERE has_summary
    UNION
    SELECT file_name, record_no, 'bad_review_line'
    FROM summary_lines LEFT JOIN review_lines USING (file_name, record_no)
    GROUP BY file_name, record_no, downloaded HAVING count(rating) < downloaded
    UNION
    SELECT file_name, record_no, 'too_long'
    FROM (
        SELECT file_name, record_no, length(asin) AS longest FROM record_values
        UNION ALL SELECT file_name, record_no, length(unnest(listed)) FROM record_values
        UNION ALL SELECT file_name, record_no, longest FROM paths WHERE NOT is_bad
        UNION ALL SELECT file_name, record_no, length(customer_id) FROM review_lines
    )
    WHERE longest > 50
    UNION
    SELECT file_name, record_no, 'merged_records' FROM record_values WHERE merged
)
SELECT file_name, record_no, error, asin
FROM faults JOIN record_values USING (file_name, record_no)
WHERE merged = (error = 'merged_records')
