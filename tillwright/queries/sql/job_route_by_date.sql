SELECT if(valid, 'valid', 'invalid') AS side, written_date AS date,
    CASE WHEN valid THEN try_cast(written_date AS DATE) END AS ingest_date,
    event_id, user_id, event, value AS amount, ts
FROM feed_records
