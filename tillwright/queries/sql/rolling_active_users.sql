SELECT strftime(day, '%Y-%m-%d') AS event_date, count(DISTINCT user_id) FILTER (bangkok::DATE = day) AS daily_users,
    count(DISTINCT user_id) AS weekly_users, sum(spent) AS weekly_purchase_total
FROM (SELECT DISTINCT bangkok::DATE AS day FROM clean) JOIN clean ON bangkok::DATE BETWEEN day - 6 AND day
GROUP BY day
