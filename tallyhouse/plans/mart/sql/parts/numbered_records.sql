-- The records of the sound files, each with its number in its file.
WITH records AS (
    SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS record_no
    FROM (@judged_files)
    WHERE verdict = 'ok'
),
cells AS (
    SELECT
        file_id,
        record_no,
        replace(replace(lower(unnest(header)), ' ($)', ''), ' ', '_') AS column_name,
        unnest(fields) AS field
    FROM records
)
SELECT *
FROM cells PIVOT (max(nullif(field, '')) FOR column_name IN (
    reference_id, country, product_code, product_name, subscription_start_date, subscription_deactivation_date,
    subscription_duration_months, order_date_kyiv, return_date_kyiv, last_rebill_date_kyiv, has_chargeback,
    has_refund, sales_agent_name, source, campaign_name, total_amount, discount_amount, number_of_rebills,
    original_amount, returned_amount, total_rebill_amount
) GROUP BY file_id, record_no)
