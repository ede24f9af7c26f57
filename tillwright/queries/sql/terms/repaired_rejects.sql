SELECT text, event_id, user_id, event, amount, lacks_keys, event_is_text, ts_is_text, amount_is_true,
    if(wall IS NOT NULL AND instant IS NULL AND regexp_matches(ts, '[T ]'), ts || '+07:00', ts) AS ts
FROM verdicts_of_tidied_rejects
