WITH @subscription_layers,
aged AS (
    SELECT product_code, ifnull(ends <= horizon, false) AS is_over, (if(is_over, ends, horizon) - starts)::INT AS age
    FROM subscriptions
),
steps AS (
    SELECT product_code, age_days, count(*) AS at_risk, count(*) FILTER (is_over AND age = age_days) AS cancelled
    FROM (SELECT DISTINCT product_code, age AS age_days FROM aged WHERE is_over)
    JOIN aged USING (product_code)
    WHERE age >= age_days
    GROUP BY ALL
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY product_code ORDER BY age_days) AS survival FROM steps
