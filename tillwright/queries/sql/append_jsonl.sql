SELECT delivery, seq, event_id, user_id, event, amount, ts,
    row_number() OVER (PARTITION BY event_id ORDER BY delivery, seq) = 1 AS is_first
FROM (SELECT 1 AS delivery, * FROM shop_events UNION ALL SELECT 2, * FROM event_resends)
