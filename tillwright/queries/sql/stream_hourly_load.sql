SELECT event_id, user_id, event, value AS amount, ts, instant AS event_time, bangkok_date AS date, bangkok_hour AS hour
FROM first_copies_of_feed_records
WHERE valid
