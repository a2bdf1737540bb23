-- uses: dump/extract_products, dump/summary_lines, dump/review_lines
SELECT file_name, record_no, asin, total, downloaded, total - downloaded AS not_downloaded,
       declared_avg_rating, avg(rating) AS actual_avg_rating
FROM extract_products
JOIN summary_lines USING (file_name, record_no)
LEFT JOIN review_lines USING (file_name, record_no)
GROUP BY ALL
