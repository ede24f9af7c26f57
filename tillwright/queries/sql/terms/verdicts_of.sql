-- What the fields of each row mean, and the first rule that it breaks.
WITH split AS (
    SELECT *,
        lower(regexp_replace(event, '^$space+|$space+$', '', 'g')) AS kind,
        regexp_replace(amount, '^$space+|$space+$', '', 'g') AS bare_amount,
        regexp_extract(
            CASE WHEN ts_is_text THEN ts END,
            '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d|\d\d:?\d\d|(?:\d\d:\d\d:\d\d|\d{6})(?:[.,]\d+)?)'
                || '(Z|[+-]\d\d(?::?[0-5]\d)?)?)?$',
            ['day', 'time', 'zone']
        ) AS parts
    FROM $input
), digits AS (
    SELECT *,
        CASE
            WHEN amount_is_true THEN 1
            WHEN regexp_full_match(bare_amount, '(?i)[+-]?nan') THEN 'NaN'::DOUBLE
            WHEN regexp_full_match(
                bare_amount,
                '(?i)[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?|inf|infinity)'
            ) THEN try_cast(replace(bare_amount, '_', '') AS DOUBLE)
        END AS number,
        replace(parts.day, '-', '') || rpad(regexp_replace(parts.time, '\D', '', 'g'), 12, '0') AS clock,
        CASE
            WHEN parts.zone = 'Z' THEN 0
            WHEN parts.zone <> '' THEN if(parts.zone[1] = '-', -1, 1)
                * (parts.zone[2:3]::INT * 60 + if(length(parts.zone) > 3, parts.zone[-2:]::INT, 0))
        END AS zone_minutes
    FROM split
), walls AS (
    SELECT *,
        coalesce(number, 0) AS value,
        CASE WHEN parts.day >= '0001' AND parts.day NOT LIKE '0000%' AND coalesce(abs(zone_minutes), 0) <= 18 * 60
            AND clock[9:10] < '24' AND clock[11:12] < '60' AND clock[13:14] < '60'
        THEN try_cast(
            regexp_replace(clock, '(....)(..)(..)(..)(..)(..)', '\1-\2-\3 \4:\5:\6.') AS TIMESTAMP
        ) END AS wall
    FROM digits
)
SELECT * EXCLUDE (bare_amount, parts, clock),
    wall - to_minutes(zone_minutes) AS instant,
    instant AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Bangkok' AS bangkok,
    strftime(bangkok, '%Y-%m-%d') AS bangkok_date,
    strftime(bangkok, '%H') AS bangkok_hour,
    strftime(wall, '%Y-%m-%d') AS wall_date,
    CASE WHEN regexp_matches(ts, '^\d{4}-\d\d-\d\d') AND ts >= '0001' AND try_cast(ts[1:10] AS DATE) IS NOT NULL
        THEN ts[1:10] ELSE 'unknown' END AS written_date,
    if(isnan(value) OR contains(amount, '_'), 0, value) AS filled_value,
    if(kind = 'purchase', value, 0) AS spent,
    if(kind = 'refund', value, 0) AS refunded,
    coalesce(regexp_full_match(event_id, 'e$space*[+-]?\p{Nd}+(_\p{Nd}+)*$space*'), false) AS event_id_ok,
    coalesce(regexp_full_match(user_id, 'u\p{Nd}+'), false) AS user_id_ok,
    CASE
        WHEN lacks_keys IS NULL THEN 'malformed'
        WHEN lacks_keys THEN 'missing_keys'
        WHEN NOT event_is_text OR kind = '' THEN 'event_empty'
        WHEN event_id IS NULL OR event_id NOT LIKE 'e%' THEN 'event_id_prefix'
        WHEN NOT event_id_ok THEN 'event_id_number'
        WHEN kind NOT IN ('view', 'purchase', 'refund') THEN 'event_not_allowed'
        WHEN kind = 'purchase' AND value <= 0 THEN 'purchase_amount'
        WHEN kind = 'view' AND value <> 0 THEN 'view_amount'
        WHEN kind = 'refund' AND value >= 0 AND NOT isnan(value) THEN 'refund_amount'
        WHEN NOT user_id_ok THEN 'user_id_format'
        WHEN wall IS NULL THEN 'ts_format'
        WHEN instant IS NULL THEN 'ts_no_timezone'
    END AS error_code,
    error_code IS NULL AS valid,
    valid AND isfinite(value) AS usable
FROM walls
