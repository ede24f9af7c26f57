SELECT event_id, item_no::INTEGER AS item_no, user_id, bangkok_date AS event_date,
    CASE WHEN json_type(item, '$.sku') = 'VARCHAR' THEN item ->> '$.sku' END AS sku,
    CASE WHEN json_type(item, '$.qty') IN ('BIGINT', 'UBIGINT') THEN try_cast(item ->> '$.qty' AS BIGINT) END AS qty
FROM (
    SELECT event_id, user_id, bangkok_date,
        unnest(doc -> '$.basket[*]') AS item, generate_subscripts(doc -> '$.basket[*]', 1) AS item_no
    FROM first_copies_of_feed_records
    WHERE usable AND kind = 'purchase' AND json_type(doc, 'basket') = 'ARRAY'
)
