WITH RECURSIVE monthly AS MATERIALIZED (
    WITH @export_layers
    SELECT source, sale_month, count(*) AS sales_count, count(*) FILTER (has_chargeback) AS chargebacks
    FROM sales
    WHERE sale_month IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT source, sale_month, 1 AS months FROM monthly WHERE 100 * chargebacks > sales_count
    UNION ALL
    SELECT later.source, later.sale_month, months + 1
    FROM runs
    JOIN monthly AS later ON later.source = runs.source AND later.sale_month = runs.sale_month + INTERVAL 1 MONTH
    WHERE 100 * chargebacks > sales_count
)
SELECT
    *,
    chargebacks / sales_count AS chargeback_rate,
    (
        SELECT sum(chargebacks) / sum(sales_count) FROM monthly
        WHERE source = this.source AND sale_month BETWEEN this.sale_month - INTERVAL 2 MONTH AND this.sale_month
    ) AS rate_3m,
    (SELECT ifnull(max(months), 0) FROM runs
        WHERE source = this.source AND sale_month = this.sale_month) AS months_over_limit
FROM monthly AS this
