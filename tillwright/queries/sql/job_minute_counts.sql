SELECT wall_date AS event_date, strftime(wall, '%H') AS event_hour, strftime(wall, '%H:%M') AS event_minute,
    count(*) AS records
FROM feed_records
GROUP BY ALL
