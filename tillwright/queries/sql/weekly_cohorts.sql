WITH weeks AS (
    SELECT user_id, spent, date_trunc('week', bangkok)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort
    FROM clean
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_week, ((monday - cohort) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention, sum(spent) AS purchase_total
FROM weeks JOIN sizes USING (cohort)
GROUP BY cohort, monday, cohort_size
