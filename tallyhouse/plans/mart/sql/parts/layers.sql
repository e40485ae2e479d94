-- The layers above raw. sales is the fact with its dates, and credited has a row per sale and agent.
typed AS MATERIALIZED (@typed_rows),
staged AS (SELECT * EXCLUDE (written, bad_columns) FROM typed WHERE reference_id <> ''),
consolidated AS (@consolidated_rows),
fact AS MATERIALIZED (
    SELECT
        reference_id, product_name, product_code, country, campaign_name, source, sales_agent_list,
        order_ts_kyiv,
        timezone('UTC', timezone('Europe/Kyiv', order_ts_kyiv)) AS order_ts_utc,
        timezone('America/New_York', timezone('UTC', order_ts_utc)) AS order_ts_ny,
        return_ts_kyiv,
        timezone('UTC', timezone('Europe/Kyiv', return_ts_kyiv)) AS return_ts_utc,
        timezone('America/New_York', timezone('UTC', return_ts_utc)) AS return_ts_ny,
        trunc((epoch(return_ts_kyiv) - epoch(order_ts_kyiv)) / 86400)::INT AS days_to_refund,
        COLUMNS('^(subscription|has)_'),
        original_amount, discount_amount, total_amount, number_of_rebills, total_rebill_amount, returned_amount,
        @net_revenue AS revenue_total,
        ifnull(total_rebill_amount, 0) AS revenue_rebills_only
    FROM consolidated
),
sales AS (
    SELECT
        *,
        ifnull(order_ts_kyiv, subscription_start_ts_kyiv)::DATE AS sale_date,
        date_trunc('month', sale_date)::DATE AS sale_month,
        ifnull(strftime(sale_date, '%Y-%m'), 'undated') AS month_label
    FROM fact
),
credited AS (
    FROM (SELECT reference_id, sales_agent_name, count(*) AS staged_rows FROM staged GROUP BY ALL)
    JOIN sales USING (reference_id)
)
