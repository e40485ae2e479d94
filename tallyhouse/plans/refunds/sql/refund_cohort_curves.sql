WITH @export_layers
SELECT
    sale_month AS order_month,
    week_no,
    count(*) AS cohort_sales,
    count(*) FILTER (days_to_refund BETWEEN 0 AND 7 * week_no - 1) AS refunded_sales,
    ifnull(sum(returned_amount) FILTER (days_to_refund BETWEEN 0 AND 7 * week_no - 1), 0) AS returned_total,
    refunded_sales / cohort_sales AS refunded_share
FROM (SELECT *, unnest(generate_series(1, 26))::INT AS week_no FROM sales WHERE order_ts_kyiv IS NOT NULL)
GROUP BY sale_month, week_no
