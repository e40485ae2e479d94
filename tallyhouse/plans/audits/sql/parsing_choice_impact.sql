WITH @export_layers,
reread AS (
    SELECT
        reference_id,
        list_transform(
            list_transform(
                [trim(order_date_kyiv, ' '), trim(return_date_kyiv, ' ')],
                lambda t: if((@date_shape) = 'zulu', t[:-2] || '+00', t)
            ),
            lambda t: if((@names_month), (@month_name_value), (@date_value))
        ) AS times,
        list_transform(
            list_transform(
                [total_amount, total_rebill_amount, returned_amount],
                lambda t: if(regexp_full_match(translate(t, '$ ', ''), '[+-]?\d+,\d\d'), replace(t, ',', '.'), t)
            ),
            lambda t: (@amount_value)
        ) AS amounts
    FROM raw
),
alternative AS (
    SELECT
        reference_id,
        max(times[1]) AS alt_order_ts_kyiv,
        trunc((epoch(max(times[2])) - epoch(max(times[1]))) / 86400)::INT AS alt_days_to_refund,
        list_sum([0, max(amounts[1]), max(amounts[2]), -max(amounts[3])]) AS alt_revenue_total
    FROM reread
    GROUP BY reference_id
)
SELECT reference_id, order_ts_kyiv, alt_order_ts_kyiv, days_to_refund, alt_days_to_refund, revenue_total,
    alt_revenue_total
FROM fact
JOIN alternative USING (reference_id)
WHERE order_ts_kyiv IS DISTINCT FROM alt_order_ts_kyiv
    OR days_to_refund IS DISTINCT FROM alt_days_to_refund
    OR revenue_total <> alt_revenue_total
