-- uses: dump/record_values, dump/summary_lines, dump/find_malformed
SELECT file_name, record_no, asin, try_cast(id_text AS BIGINT) AS id,
       CASE WHEN NOT discontinued THEN title END AS title,
       CASE WHEN NOT discontinued THEN product_group END AS product_group,
       CASE WHEN NOT discontinued THEN sales_rank END AS sales_rank,
       CASE WHEN NOT discontinued THEN total END AS review_total,
       discontinued
FROM record_values
LEFT JOIN summary_lines USING (file_name, record_no)
ANTI JOIN find_malformed USING (file_name, record_no)
