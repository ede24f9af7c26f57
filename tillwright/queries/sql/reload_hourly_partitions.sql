WITH later AS (SELECT * FROM first_copies_of_resends WHERE usable)
SELECT bangkok_date AS date, bangkok_hour AS hour, source, count(*) AS events, sum(spent) AS purchase_total
FROM (
    SELECT *, 'event_resends' AS source FROM later
    UNION ALL BY NAME
    SELECT *, 'shop_events' AS source FROM clean ANTI JOIN later USING (bangkok_date, bangkok_hour)
)
GROUP BY ALL
