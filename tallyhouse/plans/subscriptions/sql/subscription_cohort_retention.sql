WITH @subscription_layers
SELECT
    date_trunc('month', starts)::DATE AS cohort_month,
    age_months,
    count(*) AS cohort_size,
    count(*) FILTER (ends IS NULL OR date_diff('month', starts, ends) > age_months) AS retained,
    retained / cohort_size AS retention_rate
FROM (SELECT starts, ends, unnest(generate_series(0, date_diff('month', starts, horizon)))::INT AS age_months
    FROM subscriptions)
GROUP BY cohort_month, age_months
