SELECT seq, event_id, bangkok_date AS event_date, bangkok_hour AS event_hour,
    row_number() OVER (PARTITION BY bangkok_date, bangkok_hour ORDER BY seq) AS position,
    count(*) OVER (PARTITION BY bangkok_date, bangkok_hour) AS bucket_size
FROM first_copies_of_shop
WHERE valid
