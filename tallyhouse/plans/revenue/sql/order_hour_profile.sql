WITH @export_layers,
week AS (SELECT (slot // 24 + 1)::INT AS weekday_no, (slot % 24)::INT AS hour_no FROM range(168) AS slots (slot))
SELECT
    weekday_no,
    hour_no,
    count(reference_id) AS sales_count,
    ifnull(sum(revenue_total), 0) AS revenue_total,
    sales_count / (SELECT nullif(count(order_ts_ny), 0) FROM fact) AS sales_share
FROM week
LEFT JOIN fact ON isodow(order_ts_ny) = weekday_no AND hour(order_ts_ny) = hour_no
GROUP BY weekday_no, hour_no
