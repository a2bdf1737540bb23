SELECT DISTINCT asin, similar_asin
FROM similar_raw
WHERE asin IN (SELECT asin FROM products) AND similar_asin IN (SELECT asin FROM products)
