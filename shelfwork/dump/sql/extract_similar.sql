-- uses: dump/listed_codes
SELECT asin, similar_asin FROM listed_codes
