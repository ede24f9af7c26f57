SELECT seq, ts,
    CASE WHEN instant IS NOT NULL THEN 'ok' WHEN wall IS NOT NULL THEN 'ts_no_timezone' ELSE 'ts_format' END AS status,
    instant AS event_time, coalesce(instant, wall) AS lenient_time
FROM shop
