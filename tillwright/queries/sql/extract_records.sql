SELECT seq, event_id, user_id, value AS amount, doc ->> 'coupon' AS coupon
FROM feed_records
WHERE coupon IS NOT NULL AND (doc ->> 'store') IS NULL AND (doc ->> 'channel') IN ('app', 'kiosk')
