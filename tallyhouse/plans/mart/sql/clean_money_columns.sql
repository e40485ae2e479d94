SELECT
    * EXCLUDE (amounts),
    amounts[1] AS amount,
    amounts[1] IS NULL AND translate(raw_text, '$, ', '') <> '' AS malformed,
    amounts[2] AS amount_any_space
FROM (
    SELECT
        reference_id,
        column_name,
        raw_text,
        list_transform([raw_text, regexp_replace(raw_text, '[[:space:]]', '', 'g')],
            lambda t: (@amount_value)) AS amounts
    FROM sales_export UNPIVOT (raw_text FOR column_name IN (
        total_amount, discount_amount, original_amount, returned_amount, total_rebill_amount
    ))
)
