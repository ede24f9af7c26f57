SELECT field, count(*) AS records, count(*) FILTER (json_type = 'null') AS nulls,
    coalesce(string_agg(DISTINCT json_type, ',' ORDER BY json_type) FILTER (json_type <> 'null'), '') AS json_types,
    CASE
        WHEN json_types = '' OR contains(json_types, ',') THEN 'string'
        WHEN json_types <> 'number' THEN json_types
        WHEN bool_and(is_long) FILTER (json_type = 'number') THEN 'long'
        ELSE 'double'
    END AS column_type
FROM feed_keys
GROUP BY field
