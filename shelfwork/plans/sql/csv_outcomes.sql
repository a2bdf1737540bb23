-- uses: quality/csv_rows, quality/check_domains
-- What becomes of each data line when sound rows are loaded and the others set aside.
WITH parsed AS (
    SELECT line_id, export_name, table_name, fields[1] AS first, fields[2] AS second,
           CASE WHEN fields IS NULL THEN 'bad_shape'
                WHEN line_id IN (SELECT line_id FROM check_domains) THEN 'bad_value' END AS fault
    FROM csv_rows
), parents AS (
    SELECT DISTINCT export_name, table_name AS parent, second AS code
    FROM parsed
    WHERE table_name IN ('products', 'categories') AND fault IS NULL
), described AS (
    SELECT *,
           CASE WHEN table_name IN ('products', 'categories') THEN [second]
                WHEN table_name = 'reviews' THEN [try_cast(first AS BIGINT)::VARCHAR]
                ELSE [first, second] END AS key,
           CASE WHEN table_name IN ('product_categories', 'similar_products') THEN 'products'
                WHEN table_name = 'category_closure' THEN 'categories' END AS first_parent,
           CASE WHEN table_name IN ('reviews', 'similar_products') THEN 'products'
                WHEN table_name IN ('product_categories', 'category_closure') THEN 'categories' END AS second_parent
    FROM parsed
), judged AS (
    SELECT d.*,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN table_name = 'similar_products' AND b.code IS NULL THEN 'pruned'
                WHEN list_count(key) < len(key) THEN 'null_key'
                WHEN first_parent IS NOT NULL AND first IS NOT NULL AND a.code IS NULL THEN 'orphan'
                WHEN second_parent IS NOT NULL AND second IS NOT NULL AND b.code IS NULL THEN 'orphan'
           END AS rejection
    FROM described d
    LEFT JOIN parents a ON a.export_name = d.export_name AND a.parent = first_parent AND a.code = first
    LEFT JOIN parents b ON b.export_name = d.export_name AND b.parent = second_parent AND b.code = second
)
SELECT line_id, export_name, table_name,
       coalesce(rejection, CASE
           WHEN line_id = min(line_id) OVER (PARTITION BY export_name, table_name, key, rejection)
           THEN 'loaded' ELSE 'repeated_key'
       END) AS outcome
FROM judged
