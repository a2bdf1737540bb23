SELECT review_id, asin, review_date, customer_id, rating, votes, helpful
FROM review_feed
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seen_at DESC, event_id DESC) = 1
