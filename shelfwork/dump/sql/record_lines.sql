-- Every line that belongs to a record, stripped and split into tokens.
WITH numbered AS (
    SELECT file_name, line,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
           regexp_replace(line, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS text
    FROM dump_lines
), framed AS (
    SELECT *,
           count(*) FILTER (starts_with(text, 'Id:'))
               OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
           regexp_extract(text, '^(Id|ASIN|title|group|salesrank|similar|reviews):', 1) AS label,
           regexp_replace(
               text, '^(Id|ASIN|title|group|salesrank|similar|reviews):[\t-\r\x1c- \x85\xa0]*', ''
           ) AS content
    FROM numbered
    WHERE line_no > 2
)
SELECT *, regexp_extract_all(content, '[^\t-\r\x1c- \x85\xa0]+') AS tokens
FROM framed
WHERE record_no > 0
