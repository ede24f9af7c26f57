SELECT coalesce(wall_date, 'unknown') AS date, wall_date AS event_date, event_id, user_id, event, amount, ts
FROM first_copies_of_feed_records
