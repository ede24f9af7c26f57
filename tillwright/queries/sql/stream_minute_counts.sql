SELECT date_trunc('minute', instant) AS minute_start, count(*) AS events,
    count(*) FILTER (kind = 'purchase') AS purchases
FROM shop
WHERE arrival <= instant + INTERVAL 10 MINUTE
GROUP BY ALL
