WITH raw AS (SELECT DISTINCT * FROM sales_export WHERE regexp_full_match(ifnull(reference_id, ''), '[0 ]*'))
SELECT
    if(reference_id <> '', 'placeholder', 'missing') AS id_kind,
    ifnull(strftime(ifnull(order_ts_kyiv, subscription_start_ts_kyiv), '%Y-%m'), 'undated') AS month_label,
    count(*) AS row_count,
    sum(@net_revenue) AS revenue_total
FROM (@typed_rows)
GROUP BY ALL
