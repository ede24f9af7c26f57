SELECT seq, event_id, user_id, event, amount, ts
FROM shop
WHERE kind IN ('purchase', 'refund') AND NOT isnan(value) AND abs(value) >= 500
