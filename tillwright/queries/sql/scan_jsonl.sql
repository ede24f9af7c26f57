SELECT seq, doc IS NULL AS malformed, event_id, user_id, event, if(doc IS NULL, NULL, value) AS amount, ts,
    if(doc IS NULL, NULL, array_to_string(
        [name FOR name IN ['event_id', 'user_id', 'event', 'ts'] IF NOT list_contains(json_keys(doc), name)], ','
    )) AS absent_keys,
    array_to_string(
        list_sort([name FOR name IN json_keys(doc) IF name NOT IN ('event_id', 'user_id', 'event', 'amount', 'ts')]),
        ','
    ) AS extra_keys
FROM feed_lines
