SELECT file_name, count(*) AS lines, count(*) FILTER (doc IS NULL) AS malformed,
    count(doc) FILTER (NOT is_first) AS repeated, count(*) FILTER (is_first AND NOT valid) AS rejected,
    count(*) FILTER (is_first AND valid) AS loaded
FROM (SELECT *, seq IN (SELECT seq FROM first_copies_of_feed_records) AS is_first FROM feed_lines)
GROUP BY file_name
