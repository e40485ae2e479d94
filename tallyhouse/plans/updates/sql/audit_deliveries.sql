WITH @update_layers
SELECT
    written.delivery_id,
    min(written.sent_at) AS first_sent_at,
    count(*) AS received_rows,
    count(DISTINCT written.line_no) AS distinct_lines,
    greatest(max(written.line_no), 0) - count(DISTINCT written.line_no) FILTER (written.line_no > 0) AS missing_lines,
    count(DISTINCT written.line_no) FILTER (ifnull(reference_id, '') = '') AS no_id_lines,
    count(DISTINCT written.line_no) FILTER (
        reference_id <> '' AND order_ts_kyiv < date_trunc('month', timezone('Europe/Kyiv', written.sent_at))
    ) AS old_order_lines
FROM typed
GROUP BY ALL
