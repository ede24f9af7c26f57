SELECT event_id, user_id, event, value AS amount, ts, bangkok_date AS event_date
FROM verdicts_of_repaired_rejects
WHERE valid
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY text) = 1
