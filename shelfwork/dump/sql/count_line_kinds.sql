-- uses: dump/record_lines, dump/review_lines
SELECT file_name,
       CASE WHEN rating IS NOT NULL THEN 'review'
            WHEN starts_with(text, '|') THEN 'path'
            WHEN text = 'discontinued product' THEN 'discontinued'
            ELSE coalesce(nullif(label, ''), 'ignored') END AS kind,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM record_lines LEFT JOIN review_lines USING (file_name, line_no)
WHERE text <> ''
GROUP BY file_name, kind
