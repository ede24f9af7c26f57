WITH usual AS (
    SELECT user_id, zone_minutes AS usual_minutes
    FROM first_copies_of_shop
    WHERE valid
    GROUP BY user_id, zone_minutes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, zone_minutes) = 1
)
SELECT event_id, user_id, ts, coalesce(usual_minutes, 420) AS offset_minutes,
    if(usual_minutes IS NULL, 'default', 'user') AS basis, wall - to_minutes(offset_minutes) AS event_time
FROM first_copies_of_shop LEFT JOIN usual USING (user_id)
WHERE error_code = 'ts_no_timezone' AND regexp_matches(ts, '[T ]')
