-- The month-over-month report of sales.
SELECT
    this.sale_month::TIMESTAMP AS month_kyiv,
    this.revenue AS revenue_total,
    earlier.revenue AS prev_rev,
    100 * (this.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS mom_growth_pct
FROM (SELECT sale_month, sum(revenue_total) AS revenue FROM sales GROUP BY ALL) AS this
ASOF LEFT JOIN (SELECT sale_month, sum(revenue_total) AS revenue FROM sales GROUP BY ALL) AS earlier
    ON this.sale_month > earlier.sale_month
WHERE this.sale_month IS NOT NULL
ORDER BY month_kyiv
