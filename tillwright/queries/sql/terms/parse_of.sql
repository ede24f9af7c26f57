-- The fields of each line that is not blank. doc is null on a malformed line.
SELECT *,
    doc ->> 'event_id' AS event_id,
    doc ->> 'user_id' AS user_id,
    doc ->> 'event' AS event,
    doc ->> 'amount' AS amount,
    doc ->> 'ts' AS ts,
    NOT list_has_all(json_keys(doc), ['event_id', 'user_id', 'event', 'ts']) AS lacks_keys,
    json_type(doc, 'event') = 'VARCHAR' AS event_is_text,
    json_type(doc, 'ts') = 'VARCHAR' AS ts_is_text,
    (doc -> 'amount')::VARCHAR = 'true' AS amount_is_true
FROM (
    SELECT *,
        -- DuckDB forgives a trailing comma, which standard JSON does not.
        CASE WHEN text LIKE '{%' AND json_valid(text)
            AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
        THEN text END::JSON AS doc
    FROM (SELECT *, regexp_replace(line, '^$space+|$space+$', '', 'g') AS text FROM $input)
    WHERE text <> ''
)
