SELECT seq, event_id, user_id, event, amount, ts, wall_date AS event_date FROM shop WHERE wall_date = '2026-03-01'
