WITH @update_layers
SELECT
    to_timestamp((floor(epoch(written.sent_at) / 21600) - slides_back) * 21600) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS received_rows,
    count(*) FILTER (ifnull(reference_id, '') = '') AS no_id_rows,
    received_rows - no_id_rows AS staged_rows,
    count(order_ts_kyiv) FILTER (reference_id <> '') AS parsed_order_rows,
    count(*) FILTER (reference_id <> '' AND len(bad_columns) > 0) AS malformed_rows,
    parsed_order_rows / nullif(staged_rows, 0) AS parse_rate
FROM (SELECT *, unnest(range(4)) AS slides_back FROM typed)
GROUP BY window_start
