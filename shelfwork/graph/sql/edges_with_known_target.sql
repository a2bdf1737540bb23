SELECT asin, similar_asin FROM similar_raw WHERE similar_asin IN (SELECT asin FROM products)
