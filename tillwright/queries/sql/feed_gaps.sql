SELECT lag(active) OVER (ORDER BY active) + INTERVAL 1 MINUTE AS gap_start, active AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS minutes
FROM (SELECT DISTINCT date_trunc('minute', instant) AS active FROM clean)
QUALIFY minutes >= 10
