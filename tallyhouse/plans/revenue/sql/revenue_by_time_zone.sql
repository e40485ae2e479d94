WITH @export_layers
SELECT
    time_zone,
    date_trunc('month', order_ts)::DATE AS order_month,
    count(*) AS sales_count,
    sum(revenue_total) AS revenue_total,
    count(*) FILTER (date_trunc('month', order_ts) <> sale_month) AS shifted_sales
FROM sales UNPIVOT (order_ts FOR time_zone IN (
    order_ts_kyiv AS "Europe/Kyiv", order_ts_utc AS "UTC", order_ts_ny AS "America/New_York"
))
GROUP BY ALL
