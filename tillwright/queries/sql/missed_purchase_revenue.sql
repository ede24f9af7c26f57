SELECT bangkok_date AS event_date,
    count(*) FILTER (event = 'purchase') AS counted, sum(if(event = 'purchase', value, 0)) AS counted_total,
    count(*) FILTER (event <> 'purchase') AS missed, sum(if(event = 'purchase', 0, value)) AS missed_total,
    missed_total / (counted_total + missed_total) AS missed_share
FROM clean
WHERE kind = 'purchase'
GROUP BY bangkok_date
