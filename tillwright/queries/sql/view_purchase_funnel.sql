WITH viewed AS (
    SELECT bangkok_date AS event_date, user_id, min(instant) AS viewed_at FROM clean WHERE kind = 'view' GROUP BY ALL
), bought AS (
    SELECT *, (
        SELECT min(instant) FROM clean
        WHERE clean.user_id = viewed.user_id AND kind = 'purchase'
            AND instant > viewed_at AND instant <= viewed_at + INTERVAL 24 HOUR
    ) AS bought_at
    FROM viewed
), returned AS (
    SELECT *, (
        SELECT min(instant) FROM clean
        WHERE clean.user_id = bought.user_id AND kind = 'refund'
            AND instant > bought_at AND instant <= bought_at + INTERVAL 168 HOUR
    ) AS refunded_at
    FROM bought
)
SELECT event_date, count(*) AS viewers, count(bought_at) AS buyers, count(refunded_at) AS refunders,
    buyers / viewers AS conversion
FROM returned
GROUP BY event_date
