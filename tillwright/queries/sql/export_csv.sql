SELECT coalesce(COLUMNS(*), '') AS "\0"
FROM (SELECT ts, event_id, user_id, event, amount, doc ->> 'note' AS note, doc ->> 'store' AS store FROM feed_records)
