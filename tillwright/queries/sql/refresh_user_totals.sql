SELECT user_id, count(*) AS purchases, sum(value) AS purchase_total
FROM corrected
WHERE kind = 'purchase'
GROUP BY user_id
