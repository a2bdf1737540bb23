WITH described AS (
    SELECT category_id, title, coalesce((
        SELECT list(ancestor_id ORDER BY depth DESC NULLS LAST, ancestor_id)
        FROM (SELECT DISTINCT * FROM category_closure)
        WHERE descendant_id = category_id AND ancestor_id <> descendant_id
    ), []) AS ancestor_ids
    FROM categories
), linked AS (
    SELECT asin, list(struct_pack(category_id, title, ancestor_ids) ORDER BY category_id) AS items
    FROM (SELECT DISTINCT * FROM product_categories) JOIN described USING (category_id)
    GROUP BY asin
), listed AS (
    SELECT e.asin, list({'asin': p.asin, 'title': title, 'sales_rank': sales_rank} ORDER BY p.asin) AS items
    FROM (SELECT DISTINCT * FROM similar_raw) e JOIN products p ON p.asin = e.similar_asin
    GROUP BY e.asin
), rated AS (
    SELECT asin, count(*) AS n, avg(rating) AS avg_rating, list(rating) AS ratings FROM reviews GROUP BY asin
)
SELECT asin, title, product_group, sales_rank,
       coalesce(linked.items, []) AS categories, coalesce(listed.items, []) AS similar_products,
       coalesce(n, 0) AS total_reviews, avg_rating,
       [len([r FOR r IN coalesce(ratings, []) IF r = s]) FOR s IN [1, 2, 3, 4, 5]] AS stars
FROM products LEFT JOIN linked USING (asin) LEFT JOIN listed USING (asin) LEFT JOIN rated USING (asin)
