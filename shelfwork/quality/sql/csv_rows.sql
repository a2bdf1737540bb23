-- uses: quality/csv_layout
-- The data lines with their unquoted fields, which are null for an ill-shaped line.
SELECT line_id, export_name, table_name, line,
       CASE WHEN array_to_string(pieces, ',') = line AND len(pieces) = width THEN
           [nullif(CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END, '') FOR p IN pieces]
       END AS fields
FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS pieces FROM csv_lines)
JOIN (SELECT DISTINCT table_name, width FROM csv_layout) USING (table_name)
QUALIFY line_id > min(line_id) OVER (PARTITION BY export_name, table_name)
