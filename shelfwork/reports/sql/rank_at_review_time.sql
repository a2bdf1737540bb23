SELECT r.event_id, r.asin,
       CASE WHEN f.event_id IS NULL THEN p.sales_rank ELSE f.sales_rank END AS sales_rank,
       f.seen_at AS rank_seen_at,
       CASE WHEN f.event_id IS NOT NULL THEN 'feed' WHEN p.asin IS NOT NULL THEN 'catalog' ELSE 'none' END AS rank_source
FROM review_feed r
LEFT JOIN product_feed f ON f.asin = r.asin AND f.seen_at <= r.seen_at
LEFT JOIN products p ON p.asin = r.asin
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY f.seen_at DESC, f.event_id DESC) = 1
