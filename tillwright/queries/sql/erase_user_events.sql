SELECT store, date, count(*) AS rows_before, count(*) FILTER (goes) AS erased, count(*) FILTER (NOT goes) AS rows_after
FROM (
    SELECT 'events' AS store, bangkok_date AS date, user_id IN ('u7026', 'u7039') AS goes FROM clean
    UNION ALL
    SELECT 'quarantine', written_date, regexp_matches(line, '(^|[^\\])[uU](7026|7039)($|[^0-9])')
    FROM verdicts_of_parse_of_reject_lines
)
GROUP BY ALL
