SELECT written_date AS date, event_id, user_id, event, value AS amount, ts
FROM first_copies_of_feed_records
WHERE valid
