SELECT user_id, count(event_id) AS purchase_count, sum(if(isnan(value), 0, value)) AS purchase_total
FROM (
    SELECT * FROM feed_records WHERE kind = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
WHERE user_id IS NOT NULL
GROUP BY user_id
