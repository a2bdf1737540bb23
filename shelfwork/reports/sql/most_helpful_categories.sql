-- uses: reports/helpfulness_by_category
SELECT * FROM helpfulness_by_category ORDER BY avg_helpfulness DESC NULLS LAST, category_id LIMIT 5
