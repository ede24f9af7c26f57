SELECT wall_date, utc_date, bangkok_date, count(*) AS events, sum(spent) AS purchase_total,
    NOT (wall_date = utc_date AND utc_date = bangkok_date) AS shifted
FROM (SELECT *, strftime(instant, '%Y-%m-%d') AS utc_date FROM clean)
GROUP BY wall_date, utc_date, bangkok_date
