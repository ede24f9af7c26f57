WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(bangkok_arrival)), date_trunc('hour', max(bangkok_arrival)), INTERVAL 1 HOUR
    )) AS hour_start
    FROM shop
), counted AS (
    SELECT strftime(hour_start, '%Y-%m-%d') AS event_date, strftime(hour_start, '%H') AS event_hour,
        count(seq) AS events
    FROM hours LEFT JOIN clean ON date_trunc('hour', bangkok) = hour_start
    GROUP BY ALL
)
SELECT *, median(events) OVER (PARTITION BY event_hour) AS baseline,
    CASE WHEN events > 3 * baseline THEN 'high' WHEN 3 * events < baseline THEN 'low' ELSE 'normal' END AS flag
FROM counted
