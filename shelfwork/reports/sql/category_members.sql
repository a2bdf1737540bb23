-- Each linked asin with the categories it belongs to, directly or through a descendant.
SELECT asin, category_id FROM product_categories
UNION
SELECT asin, ancestor_id FROM product_categories JOIN category_closure ON category_id = descendant_id
