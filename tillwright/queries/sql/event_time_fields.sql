SELECT seq, bangkok AS local_time, bangkok_date AS local_date, wall_date AS event_date,
    strftime(wall, '%H') AS event_hour, strftime(wall, '%H:%M') AS event_minute,
    if(length(ts) >= 10, ts[1:10], 'unknown') AS ingest_date
FROM shop
