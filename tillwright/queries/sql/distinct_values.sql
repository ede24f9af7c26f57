SELECT 'event_id' AS field, event_id AS value FROM shop
UNION
SELECT 'event_date', wall_date FROM shop
