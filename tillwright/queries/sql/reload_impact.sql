WITH later AS (SELECT * FROM first_copies_of_resends WHERE usable)
SELECT bangkok_date AS event_date, bangkok_hour AS event_hour,
    count(later.seq) FILTER (clean.seq IS NOT NULL) AS kept, count(*) FILTER (clean.seq IS NULL) AS added,
    count(*) FILTER (later.seq IS NULL) AS dropped, sum(if(later.seq IS NULL, clean.spent, 0)) AS dropped_total
FROM clean FULL JOIN later USING (bangkok_date, bangkok_hour, event_id)
GROUP BY ALL
HAVING count(later.seq) > 0
