WITH @export_layers,
dated AS (
    SELECT
        *,
        if(number_of_rebills BETWEEN 1 AND 120, number_of_rebills, 1) AS n,
        ((total_rebill_amount::DECIMAL(30, 4) * 10000)::HUGEINT // n)::DECIMAL(20, 0) * 0.0001 AS instalment
    FROM sales
    WHERE sale_month IS NOT NULL
),
bookings AS (
    SELECT sale_month AS event_month, total_amount AS charged, 0 AS rebilled, 0 AS returned
    FROM dated WHERE total_amount <> 0
    UNION ALL
    SELECT sale_month + to_months(i::INT), 0, if(i < n, instalment, total_rebill_amount - instalment * (n - 1)), 0
    FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM dated WHERE total_rebill_amount <> 0)
    UNION ALL
    SELECT ifnull(date_trunc('month', return_ts_kyiv), sale_month), 0, 0, returned_amount
    FROM dated WHERE returned_amount <> 0
)
SELECT
    event_month::DATE AS event_month,
    sum(charged) AS charged_total,
    sum(rebilled) AS rebill_total,
    sum(returned) AS returned_total,
    sum(charged + rebilled - returned) AS revenue_total
FROM bookings
GROUP BY ALL
