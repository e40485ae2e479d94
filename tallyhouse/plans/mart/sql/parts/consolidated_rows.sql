-- One row for each id in staged.
SELECT
    reference_id,
    max(COLUMNS(* EXCLUDE (reference_id, sales_agent_name))),
    array_to_string(list_sort(list_distinct(list(sales_agent_name))), ', ') AS sales_agent_list
FROM (
    SELECT
        reference_id, sales_agent_name, product_name, product_code, country, campaign_name, source,
        order_ts_kyiv, return_ts_kyiv, last_rebill_ts_kyiv, subscription_start_ts_kyiv, subscription_end_ts_kyiv,
        subscription_duration_months, has_chargeback, has_refund, total_amount, discount_amount, number_of_rebills,
        original_amount, returned_amount, total_rebill_amount
    FROM staged
)
GROUP BY reference_id
