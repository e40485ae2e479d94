SELECT
    * EXCLUDE (delivery_id, line_no, sent_at), delivery_id, line_no, sent_at,
    count(*) OVER (PARTITION BY reference_id) AS records_seen
FROM (@staged_lines)
QUALIFY row_number() OVER (PARTITION BY reference_id ORDER BY sent_at DESC, delivery_id DESC, line_no DESC) = 1
