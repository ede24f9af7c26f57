SELECT name AS event, count(seq) AS rows_before, coalesce(sum(value), 0) AS total_before,
    count(seq) FILTER (is_first) AS rows_after, coalesce(sum(value) FILTER (is_first), 0) AS total_after
FROM unnest(['view', 'purchase', 'refund']) AS names(name)
LEFT JOIN (SELECT *, seq = min(seq) OVER (PARTITION BY event_id) AS is_first FROM shop) AS log ON log.event = name
GROUP BY name
