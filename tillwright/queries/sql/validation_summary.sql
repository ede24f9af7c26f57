SELECT code AS error_code, count(seq) AS records, min(seq) AS first_seq
FROM unnest([
    'ok', 'missing_keys', 'event_empty', 'event_id_prefix', 'event_id_number', 'event_not_allowed',
    'purchase_amount', 'view_amount', 'refund_amount', 'user_id_format', 'ts_format', 'ts_no_timezone'
]) AS codes(code)
LEFT JOIN first_copies_of_shop AS kept ON code = coalesce(kept.error_code, 'ok')
GROUP BY code
