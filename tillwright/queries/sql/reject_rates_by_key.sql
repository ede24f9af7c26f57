WITH feed AS (SELECT count(error_code) / count(*) AS rate FROM feed_records)
SELECT field, doc ->> field AS value, count(*) AS records, count(error_code) AS rejected,
    rejected / records AS reject_rate,
    coalesce((reject_rate - rate) / nullif(sqrt(rate * (1 - rate) / records), 0), 0) AS z_score
FROM (SELECT doc, error_code, unnest(['channel', 'build']) AS field, (SELECT rate FROM feed) AS rate FROM feed_records)
GROUP BY field, doc ->> field, rate
