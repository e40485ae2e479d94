WITH @export_layers,
judged AS (
    SELECT
        reference_id,
        sales_agent_list,
        revenue_total,
        abs(original_amount::DECIMAL(20, 4) - ifnull(discount_amount, 0) - total_amount) > 0.01 AS amount_mismatch,
        returned_amount > 0 AND revenue_total < 0 AS over_refund,
        return_ts_kyiv::DATE < order_ts_kyiv::DATE AS return_before_order,
        subscription_end_ts_kyiv::DATE < subscription_start_ts_kyiv::DATE AS end_before_start,
        has_refund AND (returned_amount > 0) IS NOT true AS flag_without_refund,
        returned_amount > 0 AND has_refund IS NOT true AS refund_without_flag
    FROM fact
)
SELECT reference_id, rule_name, sales_agent_list, revenue_total
FROM judged UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (reference_id, sales_agent_list, revenue_total))))
WHERE broken
