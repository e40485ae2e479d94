WITH lines AS MATERIALIZED (FROM (@staged_lines) WHERE trim(reference_id, '0 ') <> '')
SELECT DISTINCT ON (reference_id) reference_id, clean.sent_at AS clean_sent_at, refund.sent_at AS refund_sent_at
FROM lines AS clean
JOIN lines AS refund USING (reference_id)
WHERE NOT clean.has_refund
    AND refund.has_refund
    AND refund.sent_at > clean.sent_at
    AND refund.sent_at <= clean.sent_at + INTERVAL 336 HOUR
ORDER BY reference_id, refund_sent_at, clean_sent_at DESC
