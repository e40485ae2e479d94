WITH @subscription_layers,
paying AS (
    SELECT
        date_trunc('month', starts) AS first_month,
        date_trunc('month', ends) AS last_month,
        (((total_rebill_amount::DECIMAL(30, 4) * 20000)::HUGEINT + number_of_rebills)
            // (2::HUGEINT * number_of_rebills))
            ::DECIMAL(20, 0) * 0.0001 AS fee
    FROM subscriptions
    WHERE number_of_rebills > 0 AND total_rebill_amount > 0
)
SELECT
    report_month,
    sum(if(first_month < report_month AND ifnull(last_month >= report_month, true), fee, 0)) AS opening_mrr,
    sum(if(first_month = report_month, fee, 0)) AS new_mrr,
    sum(if(last_month = report_month, fee, 0)) AS lost_mrr,
    sum(if(last_month <= report_month, 0, fee)) AS closing_mrr,
    lost_mrr / nullif(opening_mrr, 0) AS churn_rate
FROM (SELECT unnest(generate_series(min(first_month), max(first_month), INTERVAL 1 MONTH))::DATE AS report_month
    FROM paying)
JOIN paying ON first_month <= report_month
GROUP BY report_month
