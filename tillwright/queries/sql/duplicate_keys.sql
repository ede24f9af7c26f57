SELECT event_id, count(*) AS copies, count(DISTINCT [user_id, event, amount, ts]) AS versions
FROM shop_events
GROUP BY event_id
HAVING count(*) > 1
