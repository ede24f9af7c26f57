SELECT event_id, resent_seq, original_seq,
    CASE WHEN original_seq IS NULL THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
    if(original_seq IS NULL, '', differing) AS changed_fields
FROM (
    SELECT later.event_id, later.seq AS resent_seq, earlier.seq AS original_seq,
        concat_ws(
            ',',
            CASE WHEN later.user_id IS DISTINCT FROM earlier.user_id THEN 'user_id' END,
            CASE WHEN later.kind IS DISTINCT FROM earlier.kind THEN 'event' END,
            CASE WHEN later.value IS DISTINCT FROM earlier.value THEN 'amount' END,
            CASE WHEN coalesce(later.instant <> earlier.instant, later.ts IS DISTINCT FROM earlier.ts) THEN 'ts' END
        ) AS differing
    FROM first_copies_of_resends AS later LEFT JOIN first_copies_of_shop AS earlier USING (event_id)
    WHERE later.event_id IS NOT NULL
)
