-- uses: dump/record_lines
-- The 'reviews:' lines whose two figures are counts.
SELECT *
FROM (
    SELECT file_name, record_no, line_no,
           try_cast(regexp_extract(tokens[2], '^[0-9]+$') AS INTEGER) AS total,
           try_cast(regexp_extract(tokens[4], '^[0-9]+$') AS INTEGER) AS downloaded,
           try_cast(regexp_extract(tokens[7], '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS declared_avg_rating
    FROM record_lines
    WHERE label = 'reviews'
)
WHERE total IS NOT NULL AND downloaded IS NOT NULL
