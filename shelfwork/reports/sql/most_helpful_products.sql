-- uses: reports/helpfulness_by_product
SELECT * FROM helpfulness_by_product ORDER BY avg_helpfulness DESC NULLS LAST, asin LIMIT 10
