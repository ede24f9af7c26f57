SELECT user_id, count(*) AS purchases, sum(value) AS purchase_total, max(seq) AS last_seq
FROM first_copies_of_shop
WHERE valid AND event = 'purchase'
GROUP BY user_id
