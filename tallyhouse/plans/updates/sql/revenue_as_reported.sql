WITH @merged_layers,
closes AS (SELECT DISTINCT date_trunc('month', timezone('UTC', sent_at))::DATE AS close_month FROM export_updates),
at_close AS (
    SELECT close_month, reference_id, max(COLUMNS('_amount$|_ts_kyiv$'))
    FROM closes
    JOIN typed ON ifnull(timezone('UTC', written.sent_at), '-infinity') < close_month + INTERVAL 1 MONTH
    WHERE reference_id <> ''
    GROUP BY close_month, reference_id
)
SELECT
    close_month,
    date_trunc('month', ifnull(order_ts_kyiv, subscription_start_ts_kyiv))::DATE AS sale_month,
    count(*) AS sales_count,
    sum(@net_revenue) AS revenue_total
FROM at_close
WHERE sale_month IS NOT NULL
GROUP BY ALL
