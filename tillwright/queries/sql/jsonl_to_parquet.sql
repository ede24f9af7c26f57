SELECT field AS column_name, (SELECT count(*) FROM feed_records) AS total_rows,
    count(*) FILTER (json_type <> 'null') AS filled_rows
FROM feed_keys
GROUP BY field
