WITH @export_layers,
daily AS (
    SELECT source, sale_date, count(*) AS sales_count, sum(revenue_total) AS revenue_total
    FROM sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
looking_back AS (
    SELECT this.*, ifnull(earlier.revenue_total, 0) AS earlier_revenue
    FROM (SELECT *, unnest(range(29))::INT AS days_ago FROM daily) AS this
    LEFT JOIN daily AS earlier ON earlier.source = this.source AND earlier.sale_date = this.sale_date - days_ago
)
SELECT
    source,
    sale_date,
    sales_count,
    revenue_total,
    sum(earlier_revenue) FILTER (days_ago < 7) AS revenue_7d,
    sum(earlier_revenue) FILTER (days_ago < 28) AS revenue_28d,
    CASE WHEN count(DISTINCT earlier_revenue) FILTER (days_ago > 0) > 1 THEN
        (revenue_total - avg(earlier_revenue) FILTER (days_ago > 0))
            / stddev_samp(earlier_revenue) FILTER (days_ago > 0)
    END AS z_score
FROM looking_back
GROUP BY source, sale_date, sales_count, revenue_total
