-- uses: plans/csv_outcomes
WITH files AS (
    SELECT export_name, table_name, step, count(line_id) AS lines_read,
           count(*) FILTER (outcome = 'loaded') AS sound,
           count(*) FILTER (outcome NOT IN ('loaded', 'pruned')) AS faults
    FROM (
        SELECT export_name, unnest(range(6)) AS step,
               unnest(['products', 'categories', 'product_categories', 'category_closure', 'reviews',
                       'similar_products']) AS table_name
        FROM (SELECT DISTINCT export_name FROM csv_lines)
    )
    LEFT JOIN csv_outcomes USING (export_name, table_name)
    GROUP BY ALL
)
SELECT export_name, table_name,
       CASE WHEN sum(faults) OVER (PARTITION BY export_name ORDER BY step) > faults THEN 'skipped'
            WHEN faults > 0 THEN 'failed' ELSE 'loaded' END AS status,
       lines_read, CASE status WHEN 'loaded' THEN sound ELSE 0 END AS rows_loaded
FROM files
