SELECT 'purchase_by_user' AS metric, user_id, count(*)::DOUBLE AS value
FROM feed_records WHERE event = 'purchase' GROUP BY user_id
UNION ALL SELECT 'total_records', NULL, count(*) FROM feed_records
UNION ALL SELECT 'after_dedupe', NULL, count(*) FROM first_copies_of_feed_records
UNION ALL
SELECT 'purchase_total', NULL, coalesce(sum(value), 0) FROM first_copies_of_feed_records WHERE event = 'purchase'
