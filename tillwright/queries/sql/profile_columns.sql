SELECT unnest(['event_id', 'user_id', 'event', 'amount', 'ts']) AS column_name,
    count(*) AS total_rows,
    count(*) - unnest([count(event_id), count(user_id), count(event), count(amount), count(ts)]) AS nulls_before,
    unnest(['string', 'string', 'string', 'double', 'timestamp']) AS type_after,
    count(*) - unnest([count(event_id), count(user_id), count(kind), count(*), count(wall)]) AS nulls_after
FROM shop
