SELECT user_id, min(instant) AS first_seen, max(instant) AS last_seen, last(kind ORDER BY instant, seq) AS last_kind,
    count(DISTINCT bangkok_date) AS active_days, count(*) FILTER (kind = 'view') AS views,
    count(*) FILTER (kind = 'purchase') AS purchases, count(*) FILTER (kind = 'refund') AS refunds,
    sum(spent) AS purchase_total, sum(refunded) AS refund_total
FROM clean
GROUP BY user_id
