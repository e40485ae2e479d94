WITH @subscription_layers,
calendar AS (
    SELECT product_code, unnest(generate_series(min(starts), max(horizon), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM subscriptions
    GROUP BY product_code
)
SELECT
    product_code,
    calendar_date,
    count(*) FILTER (starts = calendar_date) AS started,
    count(*) FILTER (ends = calendar_date) AS ended,
    count(*) FILTER (starts <= calendar_date AND (ends IS NULL OR ends > calendar_date)) AS active
FROM calendar
JOIN subscriptions USING (product_code)
GROUP BY ALL
