SELECT asin, side,
       (row_number() OVER (
           PARTITION BY asin, side
           ORDER BY CASE side WHEN 'best' THEN -rating::BIGINT ELSE rating END NULLS LAST,
                    helpful DESC NULLS LAST, review_id
       ))::INTEGER AS position,
       review_id, rating, helpful
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM reviews)
WHERE asin IS NOT NULL
QUALIFY position <= 5
