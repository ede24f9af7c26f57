SELECT
    CASE WHEN event_id = 'e0' THEN 'placeholder' WHEN later.arrival < kept.arrival THEN 'out_of_order' ELSE 'retry' END
        AS category,
    CASE WHEN category = 'retry'
        THEN pow(2, ceil(log2(greatest((epoch_us(later.arrival) - epoch_us(kept.arrival)) / 1e6, 1))))::BIGINT
    END AS within_seconds,
    count(*) AS repeats, count(DISTINCT event_id) AS ids
FROM shop AS later JOIN first_copies_of_shop AS kept USING (event_id)
WHERE later.seq <> kept.seq
GROUP BY ALL
