SELECT time_bucket(INTERVAL 15 MINUTE, arrival) - to_minutes(earlier) AS window_start, count(*) AS received,
    count(error_code) AS rejected, received >= 20 AND rejected * 5 > received AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM shop)
GROUP BY window_start
