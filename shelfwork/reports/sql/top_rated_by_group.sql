WITH rated AS (
    SELECT product_group, asin, rating, avg(rating) OVER (PARTITION BY product_group) AS group_mean
    FROM reviews JOIN products USING (asin)
    WHERE rating IS NOT NULL
), scored AS (
    SELECT product_group, asin, count(*) AS n_ratings, avg(rating) AS avg_rating,
           (sum(rating) + 10 * group_mean) / (count(*) + 10) AS score
    FROM rated
    GROUP BY product_group, asin, group_mean
)
SELECT product_group, asin,
       (row_number() OVER (PARTITION BY product_group ORDER BY score DESC, asin))::INTEGER AS rank,
       n_ratings, avg_rating, score
FROM scored
QUALIFY rank <= 10
