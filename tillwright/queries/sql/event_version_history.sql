WITH openers AS (
    SELECT *, (user_id, kind, value, instant) AS content
    FROM (SELECT 0 AS part, * FROM clean UNION ALL BY NAME SELECT 1 AS part, * FROM resends WHERE usable)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY event_id ORDER BY part, seq)
)
SELECT event_id, row_number() OVER in_order AS version, user_id, kind, value AS amount, instant AS event_time,
    received_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS valid_from, lead(valid_from) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY event_id ORDER BY part, seq)
