-- One row per top-level key of each record.
SELECT seq, file_name, entry.key AS field,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(entry.value::VARCHAR AS BIGINT) IS NOT NULL AS is_long
FROM (SELECT seq, file_name, doc FROM feed_records), json_each(doc) AS entry
