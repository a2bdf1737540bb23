-- uses: quality/csv_rows, quality/csv_layout
SELECT *
FROM (
    SELECT line_id, column_name, export_name, table_name,
           CASE
               WHEN text IS NULL THEN CASE WHEN column_name = 'id' THEN 'missing' END
               WHEN kind = 'code' AND length(text) > 50 THEN 'too_long'
               WHEN kind = 'int' AND try_cast(regexp_extract(text, '^-?[0-9]+$') AS INTEGER) IS NULL
                   THEN 'not_integer'
               WHEN kind = 'bigint' AND try_cast(regexp_extract(text, '^-?[0-9]+$') AS BIGINT) IS NULL
                   THEN 'not_integer'
               WHEN kind = 'date' AND (
                   text LIKE '0000%'
                   OR try_cast(regexp_extract(text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE) IS NULL
               ) THEN 'not_date'
           END AS problem,
           text AS bad_value
    FROM (
        SELECT *, fields[position] AS text
        FROM csv_rows JOIN csv_layout USING (table_name)
        WHERE fields IS NOT NULL
    )
)
WHERE problem IS NOT NULL
UNION ALL
SELECT line_id, '*', export_name, table_name, 'bad_shape', line FROM csv_rows WHERE fields IS NULL
