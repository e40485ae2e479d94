WITH @export_layers,
ranked AS (
    SELECT
        sale_month,
        sales_agent_name,
        count(*) AS sales_count,
        sum(revenue_total) AS total_revenue,
        rank() OVER (PARTITION BY sale_month ORDER BY sum(revenue_total) DESC) AS revenue_rank
    FROM credited
    WHERE sale_month IS NOT NULL
    GROUP BY sale_month, sales_agent_name
)
SELECT this.*, earlier.revenue_rank AS prev_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.sales_agent_name = this.sales_agent_name AND earlier.sale_month = this.sale_month - INTERVAL 1 MONTH
WHERE this.revenue_rank <= 10
