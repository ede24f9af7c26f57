SELECT user_id, event, count(*) AS raw_count, sum(value) AS raw_amount, count(*) FILTER (is_first) AS deduped_count
FROM (SELECT *, seq = min(seq) OVER (PARTITION BY event_id) AS is_first FROM feed_records)
GROUP BY user_id, event
