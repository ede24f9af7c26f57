SELECT event_id, user_id, value AS amount, instant AS event_time
FROM clean AS refund
WHERE kind = 'refund' AND NOT EXISTS (
    SELECT 1 FROM clean AS purchase
    WHERE purchase.kind = 'purchase' AND purchase.user_id = refund.user_id
        AND purchase.instant BETWEEN refund.instant - INTERVAL 168 HOUR AND refund.instant
)
