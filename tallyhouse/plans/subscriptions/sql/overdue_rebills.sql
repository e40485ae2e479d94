WITH @subscription_layers
SELECT
    reference_id,
    product_code,
    ifnull(last_rebill_ts_kyiv::DATE, if(number_of_rebills = 0, starts, NULL)) AS last_charge_date,
    (horizon - last_charge_date - 15) // 30 AS missed_rebills,
    CASE WHEN total_rebill_amount > 0 AND number_of_rebills > 0 THEN
        ((total_rebill_amount::DECIMAL(38, 4) * 20000)::HUGEINT // number_of_rebills + 1) // 2 * missed_rebills * 0.0001
    END AS unbilled_amount
FROM subscriptions
JOIN (SELECT reference_id, last_rebill_ts_kyiv FROM consolidated) USING (reference_id)
WHERE missed_rebills > 0 AND ifnull(ends > horizon, true)
