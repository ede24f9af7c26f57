SELECT event_id, user_id, event, amount, ts, bangkok_date AS event_date, state FROM corrected
