WITH @export_layers
SELECT
    campaign_name,
    source,
    count(*) AS sales_count,
    sum(revenue_total) AS revenue_total,
    sum(revenue_rebills_only) AS rebill_revenue,
    sum(ifnull(discount_amount, 0)) FILTER (original_amount > 0)
        / sum(original_amount) FILTER (original_amount > 0) AS discount_rate,
    count(*) FILTER (has_refund) / count(*) AS refund_rate,
    min(order_ts_kyiv) AS first_order_ts,
    max(order_ts_kyiv) AS last_order_ts
FROM fact
GROUP BY ALL
