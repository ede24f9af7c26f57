SELECT arrival_date AS batch_date, count(*) AS received, count(*) FILTER (copy_no > 1) AS duplicates,
    count(*) FILTER (copy_no = 1 AND NOT valid) AS rejected, count(*) FILTER (copy_no = 1 AND valid) AS loaded
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_date, seq) AS copy_no FROM shop)
GROUP BY arrival_date
