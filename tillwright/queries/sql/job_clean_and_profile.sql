SELECT event_id, user_id, kind AS event, filled_value AS amount, coalesce(instant, wall) AS ts,
    wall_date AS event_date, strftime(wall, '%H') AS event_hour
FROM first_copies_of_feed_records
