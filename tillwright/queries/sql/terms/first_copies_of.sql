-- The row with the lowest seq of each event id.
SELECT * FROM $input QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
