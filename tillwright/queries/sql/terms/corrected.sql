-- The clean events after the last usable resend of each id has replaced or joined them.
WITH latest AS (
    SELECT * FROM resends WHERE usable QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
)
SELECT latest.*,
    CASE
        WHEN clean.seq IS NULL THEN 'inserted'
        WHEN (latest.user_id, latest.kind, latest.value, latest.instant)
            = (clean.user_id, clean.kind, clean.value, clean.instant) THEN 'unchanged'
        ELSE 'updated'
    END AS state
FROM latest LEFT JOIN clean USING (event_id)
UNION ALL BY NAME
SELECT *, 'unchanged' AS state FROM clean ANTI JOIN latest USING (event_id)
