SELECT bangkok_date AS event_date, count(*) AS events,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay,
    count(*) FILTER (bangkok_arrival::DATE > bangkok::DATE) AS after_day_end,
    count(*) FILTER (delay < 0) AS ahead
FROM (SELECT *, (epoch_us(arrival) - epoch_us(instant)) / 1e6 AS delay FROM clean)
GROUP BY bangkok_date
