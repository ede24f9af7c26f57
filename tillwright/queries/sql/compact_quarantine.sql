SELECT text AS line, count(*) AS copies, count(DISTINCT file_name) AS files, error_code
FROM verdicts_of_parse_of_reject_lines
GROUP BY text, error_code
