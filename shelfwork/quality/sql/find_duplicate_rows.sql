-- uses: quality/csv_rows
SELECT export_name, table_name, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS n
FROM csv_rows
WHERE fields IS NOT NULL
GROUP BY export_name, table_name, fields
HAVING n > 1
