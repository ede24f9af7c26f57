SELECT event_id, user_id, event, amount, ts, 'shop_events' AS source, seq FROM clean
UNION ALL
SELECT event_id, user_id, event, amount, ts, 'event_resends', seq
FROM first_copies_of_resends ANTI JOIN clean USING (event_id)
WHERE usable
