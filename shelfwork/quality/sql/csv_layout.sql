SELECT *, count(*) OVER (PARTITION BY table_name) AS width
FROM (
    VALUES ('products', 1, 'id', 'bigint'), ('products', 2, 'asin', 'code'),
           ('products', 3, 'title', 'text'), ('products', 4, 'product_group', 'text'),
           ('products', 5, 'sales_rank', 'int'), ('products', 6, 'review_total', 'int'),
           ('categories', 1, 'title', 'text'), ('categories', 2, 'category_id', 'code'),
           ('product_categories', 1, 'asin', 'code'), ('product_categories', 2, 'category_id', 'code'),
           ('category_closure', 1, 'ancestor_id', 'code'), ('category_closure', 2, 'descendant_id', 'code'),
           ('category_closure', 3, 'depth', 'int'),
           ('reviews', 1, 'review_id', 'bigint'), ('reviews', 2, 'asin', 'code'),
           ('reviews', 3, 'review_date', 'date'), ('reviews', 4, 'customer_id', 'code'),
           ('reviews', 5, 'rating', 'int'), ('reviews', 6, 'votes', 'int'), ('reviews', 7, 'helpful', 'int'),
           ('similar_products', 1, 'asin', 'code'), ('similar_products', 2, 'similar_asin', 'code')
) AS layout (table_name, position, column_name, kind)
