SELECT ['hour', 'day', NULL, 'all'][grouping(bangkok_date, bangkok_hour) + 1] AS level,
    coalesce(bangkok_date, 'all') AS event_date, coalesce(bangkok_hour, 'all') AS event_hour,
    count(*) AS events, count(DISTINCT user_id) FILTER (kind = 'purchase') AS buyers,
    coalesce(sum(spent), 0) AS purchase_total, coalesce(sum(refunded), 0) AS refund_total,
    round(purchase_total + refund_total, 2) + 0 AS net
FROM clean
GROUP BY ROLLUP (bangkok_date, bangkok_hour)
