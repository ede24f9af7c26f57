SELECT *, received_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS arrival,
    received_at::TIMESTAMPTZ AT TIME ZONE 'Asia/Bangkok' AS bangkok_arrival,
    strftime(bangkok_arrival, '%Y-%m-%d') AS arrival_date
FROM verdicts_of_rows_of_shop_events
