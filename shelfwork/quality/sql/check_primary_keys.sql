-- uses: quality/csv_rows
WITH keyed AS (
    SELECT line_id, export_name, table_name,
           table_name NOT IN ('products', 'categories', 'reviews') AS is_pair,
           CASE WHEN table_name IN ('products', 'categories') THEN fields[2] ELSE fields[1] END AS key_1,
           CASE WHEN is_pair THEN fields[2] END AS key_2
    FROM csv_rows
    WHERE fields IS NOT NULL
)
SELECT export_name, table_name, key_1, key_2,
       CASE WHEN key_1 IS NULL OR (is_pair AND key_2 IS NULL) THEN 'null_key' ELSE 'repeated_key' END AS problem,
       count(*) AS n, min(line_id) AS first_line_id
FROM keyed k
WHERE table_name <> 'similar_products' OR EXISTS (
    FROM keyed p WHERE p.table_name = 'products' AND p.export_name = k.export_name AND p.key_1 = k.key_2
)
GROUP BY export_name, table_name, key_1, key_2, problem
HAVING n > 1 OR problem = 'null_key'
