-- uses: reports/better_selling_similar_all
SELECT asin, similar_asin FROM better_selling_similar_all WHERE asin = '0042000174'
