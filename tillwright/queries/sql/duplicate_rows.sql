SELECT seq, event_id, user_id, event, amount, ts, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS copy_no
FROM shop_events
QUALIFY count(*) OVER (PARTITION BY event_id) > 1
