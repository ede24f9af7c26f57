SELECT written_date AS date, coalesce(error_code, 'valid') AS outcome, count(*) AS line_count
FROM feed_lines
GROUP BY ALL
