-- Table rows in the shape of parsed lines: null means absent, and every value is a string.
SELECT *,
    event_id IS NULL OR user_id IS NULL OR event IS NULL OR ts IS NULL AS lacks_keys,
    true AS event_is_text,
    true AS ts_is_text,
    false AS amount_is_true
FROM $input
