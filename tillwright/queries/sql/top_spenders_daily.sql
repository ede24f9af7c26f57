SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY purchase_total DESC, user_id)::INT AS place,
    user_id, purchase_total
FROM (
    SELECT bangkok_date AS event_date, user_id, round(sum(value), 2) AS purchase_total
    FROM clean WHERE kind = 'purchase' GROUP BY ALL
)
QUALIFY place <= 10
