-- A session starts after every pause of more than 30 minutes.
SELECT user_id, session_no::BIGINT AS session_no, min(instant) AS session_start, max(instant) AS session_end,
    count(*) AS events, count(*) FILTER (kind = 'purchase') AS purchases, sum(spent) AS purchase_total
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY instant, seq) AS session_no
    FROM (
        SELECT *,
            if(instant <= lag(instant) OVER (PARTITION BY user_id ORDER BY instant, seq) + INTERVAL 30 MINUTE, 0, 1)
                AS starts
        FROM $input
    )
)
GROUP BY user_id, session_no
