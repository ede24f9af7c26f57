SELECT * REPLACE (
    lower(regexp_replace(event_id, '^$space+|$space+$', '', 'g')) AS event_id,
    lower(regexp_replace(user_id, '^$space+|$space+$', '', 'g')) AS user_id,
    regexp_replace(ts, '^$space+|$space+$', '', 'g') AS ts
)
FROM parse_of_reject_lines
