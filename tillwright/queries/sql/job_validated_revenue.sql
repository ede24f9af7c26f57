SELECT user_id, sum(value) AS purchase_total
FROM first_copies_of_feed_records
WHERE valid AND event = 'purchase'
GROUP BY user_id
