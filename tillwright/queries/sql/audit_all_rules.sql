SELECT seq, NOT lacks_keys AS keys_ok, coalesce(kind <> '', false) AS event_present, event_id_ok,
    coalesce(kind IN ('view', 'purchase', 'refund'), false) AS event_allowed,
    CASE kind
        WHEN 'purchase' THEN value > 0 WHEN 'view' THEN value = 0 WHEN 'refund' THEN value < 0 OR isnan(value) ELSE true
    END AS amount_ok,
    user_id_ok, instant IS NOT NULL AS ts_ok,
    7 - keys_ok::INT - event_present::INT - event_id_ok::INT - event_allowed::INT - amount_ok::INT - user_id_ok::INT
        - ts_ok::INT AS failures
FROM shop
WHERE NOT valid
