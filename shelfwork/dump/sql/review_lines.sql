-- uses: dump/record_lines, dump/summary_lines
-- The lines that their record's latest summary announces, if they parse as reviews.
SELECT * EXCLUDE (n_tokens)
FROM (
    SELECT l.file_name, l.record_no, l.line_no, len(tokens) AS n_tokens,
           try_cast(regexp_extract(tokens[1], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE) AS review_date,
           tokens[3] AS customer_id,
           try_cast(regexp_extract(tokens[5], '^-?[0-9]+$') AS INTEGER) AS rating,
           try_cast(regexp_extract(tokens[7], '^-?[0-9]+$') AS INTEGER) AS votes,
           try_cast(regexp_extract(tokens[9], '^-?[0-9]+$') AS INTEGER) AS helpful
    FROM record_lines l
    ASOF JOIN summary_lines s
        ON l.file_name = s.file_name AND l.record_no = s.record_no AND l.line_no >= s.line_no
    WHERE l.line_no - s.line_no BETWEEN 1 AND downloaded AND starts_with(line, '   ')
)
WHERE review_date >= DATE '0001-01-01' AND rating IS NOT NULL AND votes IS NOT NULL
  AND (helpful IS NOT NULL OR n_tokens < 9)
