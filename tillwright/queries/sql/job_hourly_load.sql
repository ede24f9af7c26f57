SELECT event_id, user_id, event, value AS amount, ts,
    replace(strftime(instant, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_dt_utc,
    bangkok_date AS event_date, bangkok_hour AS event_hour, bangkok_date AS date, bangkok_hour AS hour
FROM first_copies_of_feed_records
WHERE valid
