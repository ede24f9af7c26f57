WITH purchases AS (SELECT * FROM first_copies_of_feed_records WHERE event = 'purchase')
SELECT 'purchase_by_user' AS metric, user_id, sum(value) AS value FROM purchases GROUP BY user_id
UNION ALL SELECT 'total_records', NULL, count(*) FROM feed_records
UNION ALL SELECT 'after_dedupe', NULL, count(*) FROM first_copies_of_feed_records
UNION ALL SELECT 'purchase_records', NULL, count(*) FROM purchases
UNION ALL SELECT 'total_purchase', NULL, coalesce(sum(value), 0) FROM purchases
