-- Every row of raw typed, with the untouched row in written and its malformed cells in bad_columns.
WITH listed AS (
    SELECT
        raw AS written,
        *,
        list_transform(
            [subscription_start_date, subscription_deactivation_date, order_date_kyiv, return_date_kyiv,
                last_rebill_date_kyiv],
            lambda t: trim(t, ' ')
        ) AS date_texts,
        [total_amount, discount_amount, original_amount, returned_amount, total_rebill_amount] AS amount_texts,
        [subscription_duration_months, number_of_rebills] AS count_texts
    FROM raw
),
valued AS (
    SELECT
        *,
        list_transform(date_texts, lambda t,
            i: if(i = 3 AND (@names_month), (@month_name_value), (@date_value))) AS times,
        list_transform(amount_texts, lambda t: (@amount_value)) AS amounts,
        list_transform(count_texts, lambda t: (@count_value)) AS counts,
        list_transform([has_chargeback, has_refund], lambda t: (@flag_value)) AS flags,
        list_transform(
            [country, product_code, product_name, sales_agent_name, upper(replace(source, 'ß', 'SS')), campaign_name],
            lambda t: if(t <> '', t, 'N/A')
        ) AS labels
    FROM listed
)
SELECT
    reference_id,
    labels[1] AS country,
    labels[2] AS product_code,
    labels[3] AS product_name,
    times[1] AS subscription_start_ts_kyiv,
    times[2] AS subscription_end_ts_kyiv,
    counts[1] AS subscription_duration_months,
    times[3] AS order_ts_kyiv,
    times[4] AS return_ts_kyiv,
    times[5] AS last_rebill_ts_kyiv,
    flags[1] AS has_chargeback,
    flags[2] AS has_refund,
    labels[4] AS sales_agent_name,
    labels[5] AS source,
    labels[6] AS campaign_name,
    amounts[1] AS total_amount,
    amounts[2] AS discount_amount,
    counts[2] AS number_of_rebills,
    amounts[3] AS original_amount,
    amounts[4] AS returned_amount,
    amounts[5] AS total_rebill_amount,
    written,
    list_sort(
        list_filter(
            ['subscription_start_date', 'subscription_deactivation_date', 'order_date_kyiv', 'return_date_kyiv',
                'last_rebill_date_kyiv'],
            lambda name, i: times[i] IS NULL AND list_transform(
                [date_texts[i]], lambda t: (@date_shape) NOT IN ('blank', 'unknown') OR i = 3 AND (@names_month)
            )[1]
        )
        || list_filter(
            ['total_amount', 'discount_amount', 'original_amount', 'returned_amount', 'total_rebill_amount'],
            lambda name, i: amounts[i] IS NULL AND translate(amount_texts[i], '$, ', '') <> ''
        )
        || list_filter(
            ['subscription_duration_months', 'number_of_rebills'],
            lambda name, i: counts[i] IS NULL AND count_texts[i] <> ''
        )
    ) AS bad_columns
FROM valued
