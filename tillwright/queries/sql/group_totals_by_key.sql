SELECT doc ->> 'channel' AS channel, count(*) AS records, sum(value) AS total
FROM feed_records
WHERE event = 'purchase'
GROUP BY ALL
