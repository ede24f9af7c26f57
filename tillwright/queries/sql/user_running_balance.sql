SELECT event_id, user_id, instant AS event_time, value AS amount,
    round(sum(value) OVER (PARTITION BY user_id ORDER BY instant, seq), 2) + 0 AS balance, balance < 0 AS overdrawn
FROM clean
WHERE kind <> 'view'
