WITH @export_layers,
monthly AS (
    SELECT sale_month, count(reference_id) AS sales_count, ifnull(sum(revenue_total), 0) AS revenue_total
    FROM (SELECT unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS sale_month
        FROM sales)
    LEFT JOIN sales USING (sale_month)
    GROUP BY ALL
)
SELECT
    this.*,
    100 * (this.revenue_total - month_ago.revenue_total) / nullif(month_ago.revenue_total, 0) AS mom_growth_pct,
    100 * (this.revenue_total - year_ago.revenue_total) / nullif(year_ago.revenue_total, 0) AS yoy_growth_pct,
    (
        SELECT sum(revenue_total) FROM monthly
        WHERE sale_month BETWEEN date_trunc('year', this.sale_month) AND this.sale_month
    ) AS ytd_revenue
FROM monthly AS this
LEFT JOIN monthly AS month_ago ON month_ago.sale_month = this.sale_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago ON year_ago.sale_month = this.sale_month - INTERVAL 1 YEAR
