SELECT refund.event_id AS refund_id, refund.user_id, refund.value AS amount, purchase.event_id AS purchase_id,
    (epoch_us(refund.instant) - epoch_us(purchase.instant)) / 1e6 AS wait_seconds
FROM (SELECT * FROM clean WHERE kind = 'refund') AS refund
LEFT JOIN clean AS purchase
    ON purchase.kind = 'purchase' AND purchase.user_id = refund.user_id AND purchase.value = -refund.value
    AND purchase.instant BETWEEN refund.instant - INTERVAL 168 HOUR AND refund.instant
QUALIFY row_number() OVER (PARTITION BY refund.seq ORDER BY purchase.instant DESC, purchase.seq DESC) = 1
