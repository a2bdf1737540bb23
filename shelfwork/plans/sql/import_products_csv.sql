-- uses: quality/csv_rows, quality/check_domains
SELECT line_id, export_name, fields[2] AS asin, try_cast(fields[1] AS BIGINT) AS id,
       fields[3] AS title, fields[4] AS product_group, try_cast(fields[5] AS INTEGER) AS sales_rank,
       try_cast(fields[6] AS INTEGER) AS review_total
FROM csv_rows ANTI JOIN check_domains USING (line_id)
WHERE table_name = 'products'
