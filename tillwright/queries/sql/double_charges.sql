SELECT event_id, user_id, value AS amount, lag(event_id) OVER same AS previous_event_id,
    (epoch_us(instant) - epoch_us(lag(instant) OVER same)) / 1e6 AS gap_seconds
FROM clean
WHERE kind = 'purchase'
WINDOW same AS (PARTITION BY user_id, value ORDER BY instant, seq)
QUALIFY gap_seconds <= 60
