-- Every date cell of the export, with its trimmed text as t.
SELECT reference_id, column_name, raw_text, trim(raw_text, ' ') AS t
FROM sales_export UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
    subscription_start_date, subscription_deactivation_date, order_date_kyiv, return_date_kyiv, last_rebill_date_kyiv
))
