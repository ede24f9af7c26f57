SELECT seq, failure, if(failure IS NULL, lower(event), NULL) AS event, if(failure IS NULL, number, NULL) AS amount
FROM (
    SELECT *,
        CASE
            WHEN event_id IS NULL OR user_id IS NULL THEN 'missing_id'
            WHEN number IS NULL THEN 'bad_amount'
            WHEN event IS NULL THEN 'bad_event'
        END AS failure
    FROM shop
)
