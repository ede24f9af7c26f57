SELECT zone, strftime(timezone(zone, instant AT TIME ZONE 'UTC'), '%Y-%m-%d') AS local_date,
    count(*) AS events, count(DISTINCT user_id) AS users, sum(spent) AS purchase_total
FROM (SELECT *, unnest(['Asia/Bangkok', 'Asia/Kolkata', 'America/New_York']) AS zone FROM clean)
GROUP BY ALL
