WITH @export_layers
SELECT
    product_name,
    negative_delays,
    len(days) AS refunds,
    len(list_filter(days, lambda delay: delay <= 14)) AS within_14_days,
    list_avg(days) AS avg_days,
    days[(len(days) + 1) // 2] AS median_days,
    days[(9 * len(days) + 9) // 10] AS p90_days,
    days[-1] AS max_days
FROM (
    SELECT
        product_name,
        count(*) FILTER (days_to_refund < 0) AS negative_delays,
        list_sort(list_filter(list(days_to_refund), lambda delay: delay >= 0)) AS days
    FROM fact
    WHERE days_to_refund IS NOT NULL
    GROUP BY product_name
)
