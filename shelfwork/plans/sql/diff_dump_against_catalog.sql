-- uses: plans/first_records
SELECT asin, change, CASE change WHEN 'changed' THEN differing END AS changed_fields, old_rank, new_rank
FROM (
    SELECT asin, p.sales_rank AS old_rank, d.sales_rank AS new_rank,
           CASE WHEN p.id IS NULL THEN 'new' WHEN d.id IS NULL THEN 'absent' ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN p.title IS DISTINCT FROM d.title THEN 'title' END,
               CASE WHEN p.product_group IS DISTINCT FROM d.product_group THEN 'product_group' END,
               CASE WHEN p.sales_rank IS DISTINCT FROM d.sales_rank THEN 'sales_rank' END,
               CASE WHEN p.review_total IS DISTINCT FROM d.review_total THEN 'review_total' END
           ) AS differing
    FROM products p FULL JOIN first_records d USING (asin)
)
WHERE change <> 'changed' OR differing <> ''
