SELECT side, row_number() OVER (PARTITION BY side ORDER BY seq)::INT AS position,
    seq, event_id, user_id, event, amount, ts
FROM (
    (SELECT 'head' AS side, * FROM shop_events ORDER BY seq LIMIT 3)
    UNION ALL
    (SELECT 'tail', * FROM shop_events ORDER BY seq DESC LIMIT 5)
)
