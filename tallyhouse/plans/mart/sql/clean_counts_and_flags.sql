WITH @export_layers
SELECT
    reference_id,
    subscription_duration_months,
    number_of_rebills,
    has_chargeback,
    has_refund,
    list_has_any(bad_columns, ['subscription_duration_months', 'number_of_rebills']) AS malformed
FROM typed
