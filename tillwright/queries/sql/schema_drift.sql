SELECT field, json_type, count(*) AS records, count(DISTINCT file_name) AS files,
    arg_min(file_name, seq) AS first_file, arg_max(file_name, seq) AS last_file,
    arg_min(file_name, seq) <> (SELECT arg_min(file_name, seq) FROM feed_records) AS appeared,
    arg_max(file_name, seq) <> (SELECT arg_max(file_name, seq) FROM feed_records) AS vanished
FROM feed_keys
GROUP BY field, json_type
